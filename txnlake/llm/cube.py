"""Balanced sampling with the cube method, constrained on word and document counts.

See Deville and Tillé, "Efficient balanced sampling: the cube method" (2004).
"""

import numpy as np

_SETTLED = 1e-9
_PLAIN_SAMPLING_ATTEMPTS = 8


def find_undecided(probs: np.ndarray) -> np.ndarray:
    """Return the indices of inclusion probabilities strictly between 0 and 1."""
    return np.flatnonzero((probs > 0) & (probs < 1))


def run_flight_phase(
    probs: np.ndarray,
    word_counts: np.ndarray,
    doc_counts: np.ndarray,
    max_undecided: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``max_undecided`` (2 or more) remain.

    Preserves the expected word and document totals and each unit's expected inclusion probability.
    Any three units have a direction that changes neither total. Disjoint triples step forward or
    backward along their directions simultaneously, until one unit in each is decided.
    """
    probs = probs.astype(np.float64)
    while len(undecided := find_undecided(probs)) > max_undecided:
        num_triples = min(len(undecided) // 3, len(undecided) - max_undecided)
        triples = undecided[: 3 * num_triples].reshape(num_triples, 3)
        current = probs[triples]
        direction = _null_vectors(word_counts[triples], doc_counts[triples])
        forward_step = _max_step_sizes(current, direction)
        backward_step = _max_step_sizes(current, -direction)
        is_forward = (
            rng.random(num_triples) * (forward_step + backward_step) < backward_step
        )
        updated = (
            current
            + np.where(is_forward, forward_step, -backward_step)[:, None] * direction
        )
        probs[triples] = np.where(
            abs(updated - updated.round()) < _SETTLED, updated.round(), updated
        )
    return probs


def run_landing_phase(
    probs: np.ndarray,
    word_counts: np.ndarray,
    doc_counts: np.ndarray,
    word_tolerance: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Decide the few remaining units by exhaustive search over all roundings.

    Prefers a word count error within ``word_tolerance``, then a document count error of at most
    one, then the smallest word count error. Ties are broken randomly, weighted by likelihood.
    """
    probs, undecided = probs.astype(np.float64), find_undecided(probs)
    current = probs[undecided]
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    word_error, doc_error = (
        abs((roundings - current) @ counts[undecided])
        for counts in (word_counts, doc_counts)
    )
    log_likelihood = np.log(np.where(roundings, current, 1 - current)).sum(axis=1)
    tiebreaker = log_likelihood + rng.gumbel(size=len(roundings))
    costs = np.round(
        [word_error, np.maximum(doc_error, 1), np.maximum(word_error, word_tolerance)],
        6,
    )
    probs[undecided] = roundings[np.lexsort([-tiebreaker, *costs])[0]]
    return probs


def draw_balanced_sample(
    probs: np.ndarray,
    word_counts: np.ndarray,
    doc_counts: np.ndarray,
    max_undecided: int,
    word_tolerance: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run the flight phase until at most ``max_undecided`` units remain, then the landing phase.

    Retries if the word count error exceeds ``word_tolerance`` or the document count error exceeds
    one. A single dominant unit can make every attempt fail. That unit is then decided first, and
    the others are rescaled to meet the word count at the expense of the document count.
    """

    def compute_errors(sample: np.ndarray) -> tuple[float, float]:
        return max(abs((sample - probs) @ word_counts), word_tolerance), max(
            abs((sample - probs) @ doc_counts), 1
        )

    start_probs, candidates = probs, []
    for attempt in range(1, _PLAIN_SAMPLING_ATTEMPTS + max_undecided):
        flight_probs = run_flight_phase(
            start_probs, word_counts, doc_counts, max_undecided, rng
        )
        candidates.append(
            run_landing_phase(
                flight_probs, word_counts, doc_counts, word_tolerance, rng
            )
        )
        best_sample = min(candidates, key=compute_errors)
        undecided = find_undecided(flight_probs)
        word_error, doc_error = compute_errors(best_sample)
        is_acceptable = word_error == word_tolerance and (
            doc_error == 1 or attempt >= _PLAIN_SAMPLING_ATTEMPTS
        )
        if is_acceptable or not 0 < len(undecided) < len(find_undecided(start_probs)):
            break
        if attempt >= _PLAIN_SAMPLING_ATTEMPTS:
            start_probs = _presample_unit(
                undecided[word_counts[undecided].argmax()],
                start_probs,
                word_counts,
                rng,
            )
    return best_sample


def _presample_unit(
    unit: int, probs: np.ndarray, word_counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide one unit and rescale the other probabilities to compensate for its word count.

    The outcome is random if both can be compensated for; otherwise it minimizes the error.
    """
    others = np.setdiff1d(find_undecided(probs), unit)
    expected_words = probs[others] @ word_counts[others]
    available_words = word_counts[others].sum()
    required_words = (
        expected_words + (probs[unit] - np.array([0, 1])) * word_counts[unit]
    )
    feasible_words = np.clip(required_words, 0, available_words)
    errors = abs(required_words - feasible_words)
    outcome = errors.argmin() if errors.any() else int(rng.random() < probs[unit])

    probs = probs.copy()
    probs[unit] = outcome
    if feasible_words[outcome] < expected_words:
        probs[others] *= feasible_words[outcome] / expected_words
    elif feasible_words[outcome] > expected_words:
        exclusion_scale = (available_words - feasible_words[outcome]) / (
            available_words - expected_words
        )
        probs[others] = 1 - (1 - probs[others]) * exclusion_scale
    return probs


def _null_vectors(word_counts: np.ndarray, doc_counts: np.ndarray) -> np.ndarray:
    """Return a direction orthogonal to both constraints for each row of three units."""
    direction = np.cross(word_counts.astype(np.float64), doc_counts.astype(np.float64))
    # If all three units have the same words per document, the two constraints are collinear.
    is_collinear = ~direction.any(axis=1)
    direction[is_collinear, 0], direction[is_collinear, 1] = (
        doc_counts[is_collinear, 1],
        -doc_counts[is_collinear, 0],
    )
    return direction


def _max_step_sizes(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each row's largest step along ``direction`` that keeps probabilities in [0, 1]."""
    margin = np.where(direction > 0, 1 - probs, probs)
    steps = np.divide(
        margin, abs(direction), out=np.full_like(margin, np.inf), where=direction != 0
    )
    return steps.min(axis=1)
