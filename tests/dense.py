"""Double-precision NumPy reference implementations of both networks over full, padded sequences."""

import numpy as np

from tests.support import run_sql


def read_stored_tensors(data_dir):
    rows = run_sql(data_dir, "SELECT * FROM checkpoint_tensors").to_pylist()
    return {row["tensor_name"]: np.reshape(row["cells"], row["shape"]) for row in rows}


def probability(tensors, x):
    def linear(name, inputs):
        return inputs @ tensors[f"{name}.weight"].T + tensors[f"{name}.bias"]

    def layer_norm(name, inputs):
        normalized = (inputs - inputs.mean(1, keepdims=True)) / np.sqrt(
            inputs.var(1, keepdims=True) + 1e-5
        )
        return normalized * tensors[f"{name}.weight"] + tensors[f"{name}.bias"]

    h = linear("embed", x)
    for i in range(16):
        angle = np.arange(len(x)) / 10000 ** (2 * i / 32)
        h[:, 2 * i] += np.sin(angle)
        h[:, 2 * i + 1] += np.cos(angle)
    qkv = np.hsplit(linear("qkv", h), 12)
    heads = []
    for q, k, v in zip(qkv[:4], qkv[4:8], qkv[8:], strict=True):
        scores = q @ k.T / np.sqrt(8)
        weights = np.exp(scores - scores.max(1, keepdims=True))
        heads.append(weights @ v / weights.sum(1, keepdims=True))
    u = layer_norm("norm1", h + linear("attn_out", np.hstack(heads)))
    z = layer_norm("norm2", u + linear("ff2", linear("ff1", u).clip(0)))
    return 1 / (1 + np.exp(-linear("head2", linear("head1", z.mean(0)).clip(0))[0]))


def reference_reconstruction(tensors, x):
    def linear(name, inputs):
        return inputs @ tensors[f"{name}.weight"].T + tensors[f"{name}.bias"]

    latent = linear("down", linear("enc2", linear("enc1", x).clip(0)).clip(0).ravel())
    return linear("dec2", linear("dec1", linear("up", latent).reshape(-1, 8)).clip(0))
