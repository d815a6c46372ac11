"""The gamma function's logarithm and derivatives, and quantiles of gamma distributions, for arrays."""

import numpy as np

_SHIFT = 12
# Coefficients of the series for large arguments: Bernoulli numbers over their index products.
_SERIES = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188, -691 / 360360, 1 / 156)
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(64)


def log_gamma(x) -> np.ndarray:
    x = np.asarray(x, float)
    small = x < _SHIFT                            # moved up to where the series is exact
    y = np.where(small, x + _SHIFT, x)
    series = sum(c * y ** -(2 * i + 1.0) for i, c in enumerate(_SERIES))
    out = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series
    out[small] -= np.log(x[small][..., None] + np.arange(_SHIFT)).sum(axis=-1)
    return out


def digamma(x) -> np.ndarray:
    """The derivative of :func:`log_gamma`."""
    x = np.asarray(x, float)
    small = x < _SHIFT
    y = np.where(small, x + _SHIFT, x)
    out = np.log(y) - 0.5 / y - sum((2 * i + 1) * c * y ** -(2 * i + 2.0) for i, c in enumerate(_SERIES))
    out[small] -= (1 / (x[small][..., None] + np.arange(_SHIFT))).sum(axis=-1)
    return out


def trigamma(x) -> np.ndarray:
    """The second derivative of :func:`log_gamma`."""
    x = np.asarray(x, float)
    small = x < _SHIFT
    y = np.where(small, x + _SHIFT, x)
    out = 1 / y + 0.5 / y ** 2 + sum((2 * i + 1) * (2 * i + 2) * c * y ** -(2 * i + 3.0) for i, c in enumerate(_SERIES))
    out[small] += (1 / (x[small][..., None] + np.arange(_SHIFT)) ** 2).sum(axis=-1)
    return out


def _log_share_below(shape: np.ndarray, log_x: np.ndarray) -> np.ndarray:
    """The logarithm of the chance that a gamma variable of rate 1 is at most ``x``, where that is
    no more than about its mean."""
    x, out = np.exp(log_x), np.empty(len(shape))
    low = shape < 100
    a, own = shape[low], x[low]
    term = total = np.ones(len(a))
    k = 0
    while len(a) and np.any(term > 1e-17 * total):
        k += 1
        term = term * own / (a + k)
        total = total + term
    out[low] = a * log_x[low] - own - log_gamma(a + 1) + np.log(total)
    # A smooth bell for large shapes: nearly all that lies below x lies within 12 deviations of it.
    a, own = shape[~low, None], x[~low, None]
    half = np.minimum(own, 12 * np.sqrt(a)) / 2
    at = own - half + half * _NODES
    height = (a - 1) * np.log(at / own) - (at - own)
    out[~low] = np.log((np.exp(height) * _WEIGHTS * half).sum(axis=1)) + (a[:, 0] - 1) * log_x[~low] - own[:, 0] - log_gamma(a[:, 0])
    return out


def gamma_quantile(share: float, shape, rate) -> np.ndarray:
    """The value below which a gamma variable lies with chance ``share``, at most one half. The chance
    is concave in logarithms, so that Newton's steps reach it from any start."""
    shape = np.asarray(shape, float)
    normal = {0.05: -1.6448536269514722}.get(share, -1.0)
    guess = shape * np.maximum(1 - 1 / (9 * shape) + normal / (3 * np.sqrt(shape)), 0) ** 3
    floor = (np.log(share) + log_gamma(shape + 1)) / shape        # exact for small values
    log_x = np.where(guess > 0.1 * shape, np.log(np.maximum(guess, 1e-300)), floor)
    for _ in range(100):
        below = _log_share_below(shape, log_x)
        density = shape * log_x - np.exp(log_x) - log_gamma(shape)
        step = (np.log(share) - below) * np.exp(below - density)
        log_x = np.minimum(log_x + step, np.log(shape))
        if np.all(np.abs(step) < 1e-13 * np.maximum(1, np.abs(log_x))):
            break
    return np.exp(log_x) / rate
