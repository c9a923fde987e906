"""A generative label model for weak supervision (based on Ratner et al., NIPS 2016).

Voters (labelling functions) that share words or rules are correlated, and treating them as
independent would double-count evidence. Each voter is therefore conditioned on the mostly unobserved
label and on its parent in a dependency tree (Chow and Liu, 1968). Expectation maximization fits the
tree and its probabilities to the counts of distinct vote patterns, which are sufficient statistics.
"""

from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6
# Pseudocount, split across labels by their priors, that prevents zero probabilities.
_SMOOTHING = 1.0


class LabelModel(NamedTuple):
    """Fitted voter statistics and the posterior probability of toxicity for each input vote pattern."""

    posteriors: np.ndarray
    # Per voter: the fraction of texts it votes on, and the probability that its vote is correct.
    coverages: np.ndarray
    accuracies: np.ndarray
    # Pairwise voter correlations, conditional on the label.
    correlations: np.ndarray
    # Each voter's parent in the dependency tree. The first voter is the root and points to itself.
    parents: np.ndarray


def fit_label_model(
    votes: np.ndarray,
    predicts_toxic: np.ndarray,
    unlabelled_counts: np.ndarray,
    labelled_counts: np.ndarray,
) -> LabelModel:
    """Fit the model to distinct vote patterns, given as rows of the boolean matrix ``votes``.

    ``unlabelled_counts`` holds the number of unlabelled texts per pattern, and ``labelled_counts`` the
    number of known clean and toxic texts, in two columns. Any labelled texts are upweighted to at
    least the total weight of the unlabelled ones, so the latent label stays aligned with the ground
    truth regardless of corpus size.
    """
    labelled_weights = labelled_counts * max(
        1.0, unlabelled_counts.sum() / max(labelled_counts.sum(), 1)
    )
    # Initialize with a soft majority vote, treating patterns with at most one vote as clean.
    posteriors = 1 / (
        1 + np.exp(-4 * (votes @ np.where(predicts_toxic, 1.0, -1.0) - 1.5))
    )
    for _ in range(_MAX_ITERATIONS):
        weights = labelled_weights + unlabelled_counts[:, None] * np.column_stack(
            [1 - posteriors, posteriors]
        )
        priors = (weights.sum(axis=0) + 0.5) / (weights.sum() + 1)
        joint = _joint_probabilities(votes, weights, priors)
        parents = _dependency_tree(joint, priors)
        previous = posteriors
        posteriors = _posteriors(votes, joint, priors, parents)
        if np.allclose(posteriors, previous, atol=_TOLERANCE):
            break

    vote_probs = np.einsum("yjja->yj", joint[..., 1])
    coverages = priors @ vote_probs
    toxic_given_vote = priors[1] * vote_probs[1] / coverages
    covariances = np.einsum(
        "y,yjk->jk",
        priors,
        joint[..., 1, 1] - vote_probs[:, :, None] * vote_probs[:, None, :],
    )
    std_devs = np.sqrt(priors @ (vote_probs * (1 - vote_probs)))
    accuracies = np.where(predicts_toxic, toxic_given_vote, 1 - toxic_given_vote)
    return LabelModel(
        posteriors,
        coverages,
        accuracies,
        covariances / np.outer(std_devs, std_devs),
        parents,
    )


def _joint_probabilities(
    votes: np.ndarray, weights: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Return P(voter j = a, voter k = b | label y), indexed as ``[y, j, k, a, b]`` (0: abstain, 1: vote)."""
    states = np.stack([~votes, votes], axis=-1).astype(float)
    counts = np.einsum("ny,nja,nkb->yjkab", weights, states, states, optimize=True)
    counts += _SMOOTHING / 4 * priors[:, None, None, None, None]
    return counts / counts.sum(axis=(3, 4), keepdims=True)


def _dependency_tree(joint: np.ndarray, priors: np.ndarray) -> np.ndarray:
    """Build the maximum spanning tree over mutual information given the label, rooted at the first voter."""
    independent = joint.sum(axis=4, keepdims=True) * joint.sum(axis=3, keepdims=True)
    mutual_info = np.einsum("y,yjkab->jk", priors, joint * np.log(joint / independent))
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        edges = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(edges.argmax(), edges.shape)
        parents[child], in_tree[child] = parent, True
    return parents


def _posteriors(
    votes: np.ndarray, joint: np.ndarray, priors: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    voters = np.arange(len(parents))
    states = votes.astype(int)
    parent_joint = joint[:, voters, parents]
    conditionals = parent_joint / parent_joint.sum(axis=2, keepdims=True)
    conditionals[:, 0] = parent_joint[:, 0].sum(axis=2, keepdims=True)
    clean, toxic = (
        np.log(conditionals[:, voters, states, states[:, parents]]).sum(axis=2)
        + np.log(priors)[:, None]
    )
    return np.exp(toxic - np.logaddexp(clean, toxic))
