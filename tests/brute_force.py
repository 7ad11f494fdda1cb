"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

import math
import statistics

import numpy as np


def solve_page_rank(nodes, weights, damping=0.85):
    """Compute exact PageRank scores by solving the linear system for the dense transition matrix."""
    num_nodes = len(nodes)
    transitions = np.array(
        [[weights.get((src, dst), 0.0) for dst in nodes] for src in nodes], float
    )
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return dict(zip(nodes, scores))


def iterative_sigma_clip(values):
    """Sigma-clip high outliers; return (input count, inlier count, clipping passes, final threshold)."""
    inliers, passes = values, 0
    while True:
        threshold = statistics.fmean(inliers) + 3 * statistics.pstdev(inliers)
        remaining = [value for value in inliers if value <= threshold + 1e-12]
        if len(remaining) == len(inliers):
            return len(values), len(inliers), passes, threshold
        inliers, passes = remaining, passes + 1


def garch_loss(returns, alpha, beta):
    """Compute the mean loss of a GARCH(1,1) model and its one-step-ahead volatility forecast."""
    variance = long_run_variance = statistics.fmean(value**2 for value in returns)
    losses = []
    for value in returns:
        losses.append(math.log(variance) + value**2 / variance)
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * value**2 + beta * variance
        )
    return statistics.fmean(losses), math.sqrt(variance)


def roc_auc(scores, labels):
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly."""
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2
