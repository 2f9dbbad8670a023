"""Autoencoder network: encodes each step, compresses the whole sequence through a bottleneck, and decodes it.

e = relu(enc2(relu(enc1(x))))           per step
r = up(down(e))                         all steps concatenated
reconstruction = dec2(relu(dec1(r)))    per step
"""

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame

from gavelwatch.config import AUTOENCODER, FEATURES, MAX_LEN
from gavelwatch.models import layers
from gavelwatch.models.layers import Tensors
from gavelwatch.models.reconstruction import (
    BOTTLENECK_DIM,
    compute_reconstruction_errors,
)
from gavelwatch.operators.scaling import Scaler

_STEP_HIDDEN_DIM = 16
_STEP_LATENT_DIM = 8
_RELU_LAYERS = ("enc1", "enc2", "dec1")


def layer_shapes(n_steps: int) -> dict[str, tuple[int, int]]:
    """Return the weight shape of each layer, in forward-pass order."""
    return {
        "enc1": (_STEP_HIDDEN_DIM, len(FEATURES)),
        "enc2": (_STEP_LATENT_DIM, _STEP_HIDDEN_DIM),
        "down": (BOTTLENECK_DIM, n_steps * _STEP_LATENT_DIM),
        "up": (n_steps * _STEP_LATENT_DIM, BOTTLENECK_DIM),
        "dec1": (_STEP_HIDDEN_DIM, _STEP_LATENT_DIM),
        "dec2": (len(FEATURES), _STEP_HIDDEN_DIM),
    }


@dataclass(frozen=True)
class AutoencoderNetwork:
    """Autoencoder that scores each sequence with its reconstruction error."""

    model_type: ClassVar[str] = AUTOENCODER
    architecture: ClassVar[str] = "autoencoder"

    tensors: Tensors
    n_steps: int = MAX_LEN

    def __post_init__(self) -> None:
        layers.check_shapes(self.tensors, layer_shapes(self.n_steps))

    def score(self, sequences: DataFrame, scaler: Scaler) -> DataFrame:
        """Score each sequence, replacing the ``steps`` column with ``score`` and ``real_error``."""
        tensors = {
            name: tensor.astype(np.float64) for name, tensor in self.tensors.items()
        }
        return compute_reconstruction_errors(
            sequences, scaler, lambda batch: _reconstruct(tensors, batch), self.n_steps
        )


def _reconstruct(tensors: Tensors, sequences: np.ndarray) -> np.ndarray:
    activations = sequences
    for layer, (_, input_dim) in layer_shapes(sequences.shape[1]).items():
        activations = layers.linear(tensors, layer, activations.reshape(-1, input_dim))
        if layer in _RELU_LAYERS:
            activations = layers.relu(activations)
    return activations.reshape(sequences.shape)
