"""Adam optimizer (Kingma and Ba, 2015) for small models trained on a bounded labelled sample."""

from collections.abc import Callable, Sequence

import numpy as np

MOMENTUM, VARIANCE_DECAY = 0.9, 0.999


def minimize(
    grad_fn: Callable[..., Sequence[np.ndarray]],
    init_params: Sequence[np.ndarray],
    num_steps: int,
    lr: float,
) -> list[np.ndarray]:
    """Run ``num_steps`` Adam updates from ``init_params``; ``grad_fn`` maps the parameter arrays to their gradients."""
    params = [array.astype(float) for array in init_params]
    means, variances = ([np.zeros_like(array) for array in params] for _ in range(2))
    for step in range(1, num_steps + 1):
        step_size = lr * np.sqrt(1 - VARIANCE_DECAY**step) / (1 - MOMENTUM**step)
        for param, mean, variance, gradient in zip(
            params, means, variances, grad_fn(*params), strict=True
        ):
            mean += (1 - MOMENTUM) * (gradient - mean)
            variance += (1 - VARIANCE_DECAY) * (gradient**2 - variance)
            param -= step_size * mean / (np.sqrt(variance) + 1e-8)
    return params
