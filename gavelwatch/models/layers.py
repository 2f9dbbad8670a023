"""NumPy implementations of the layers used by the checkpointed networks."""

from collections.abc import Mapping

import numpy as np

# Parameters by name: `LAYER.weight`, of shape (out, in), and `LAYER.bias`.
Tensors = dict[str, np.ndarray]

_NORM_EPSILON = 1e-5


def check_shapes(tensors: Tensors, shapes: Mapping[str, tuple[int, ...]]) -> None:
    """Raise ValueError unless every layer has a weight and a bias of the expected shape."""
    for layer, shape in shapes.items():
        for name, expected in (
            (f"{layer}.weight", shape),
            (f"{layer}.bias", shape[:1]),
        ):
            if name not in tensors or tensors[name].shape != expected:
                raise ValueError(
                    f"The checkpoint needs a tensor {name} of shape {list(expected)}"
                )


def linear(tensors: Tensors, layer: str, inputs: np.ndarray) -> np.ndarray:
    """Compute ``weight @ x + bias`` for each row x."""
    outputs = inputs @ tensors[f"{layer}.weight"].T
    outputs += tensors[f"{layer}.bias"]
    return outputs


def relu(values: np.ndarray) -> np.ndarray:
    """Apply ``max(x, 0)`` in place."""
    return np.maximum(values, 0, out=values)


def layer_norm(tensors: Tensors, layer: str, inputs: np.ndarray) -> np.ndarray:
    """Standardise each row, then apply the layer's weight and bias."""
    outputs, inv_std = _center_rows(inputs)
    outputs *= inv_std[:, None]
    outputs *= tensors[f"{layer}.weight"]
    outputs += tensors[f"{layer}.bias"]
    return outputs


def mean_layer_norm(tensors: Tensors, layer: str, inputs: np.ndarray) -> np.ndarray:
    """Return the output of ``layer_norm`` averaged over the rows."""
    centered, inv_std = _center_rows(inputs)
    return (
        inv_std @ centered / len(inputs) * tensors[f"{layer}.weight"]
        + tensors[f"{layer}.bias"]
    )


def bot_probability(tensors: Tensors, features: np.ndarray) -> np.ndarray:
    """Apply the classification head, ``sigmoid(head2(relu(head1(x))))``, to each row x."""
    logits = linear(tensors, "head2", relu(linear(tensors, "head1", features)))[:, 0]
    return np.exp(-np.logaddexp(0, -logits))


def _center_rows(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centered rows and their inverse standard deviations.

    Uses dot products because they are much faster than sum reductions on short rows.
    """
    width = inputs.shape[1]
    centered = inputs - (inputs @ np.ones(width, inputs.dtype) / width)[:, None]
    return centered, 1 / np.sqrt(np.vecdot(centered, centered) / width + _NORM_EPSILON)
