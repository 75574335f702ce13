"""A linear-chain conditional random field (CRF) that tags each token as clean or toxic.

A tag sequence's score is the sum of the feature weights of its toxic tokens, plus a transition
weight (*coupling*) for each adjacent toxic pair. With two tags, and sequence boundaries treated as
clean, this single parameter can represent any transition matrix.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridsheaf.llm.kernels.arrays import (
    to_list_array,
    parent_indices,
    scan,
    is_run_start,
)
from gridsheaf.llm.kernels.text import (
    LETTER,
    NUMBER,
    character_classes,
    code_points,
    split_at_positions,
    rebatch_texts,
)

# Features are prefixes of these lengths, taken from the token with a trailing space appended.
# The longest is effectively the whole word; shorter ones generalise to inflections and compounds.
FEATURE_LENGTHS = (3, 4, 5, 6, 7, 8, 64)

_BATCH_BYTES = 1 << 20
_DENSE_WINDOW_TOKENS = 128
_MAX_LOG_ODDS = 30.0


def tokenize(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the alphanumeric tokens, their offsets within each text, and per-text token bounds."""
    points, bounds = code_points(texts)
    char_classes = classes.take(points)
    is_alnum = (char_classes == LETTER) | (char_classes == NUMBER)
    continues_token = np.zeros(len(points) + 1, bool)
    continues_token[1:-1] = is_alnum[:-1] & is_alnum[1:]
    continues_token[bounds] = False
    starts = np.flatnonzero(is_alnum & ~continues_token[:-1])
    ends = np.flatnonzero(is_alnum & ~continues_token[1:]) + 1
    offsets = np.column_stack([starts, ends])
    token_bounds = np.searchsorted(starts, bounds)
    segments = split_at_positions(texts, np.append(offsets, len(points)))
    tokens = segments.take(np.arange(0, len(segments), 2)).view(pa.string())
    return tokens, offsets - bounds[parent_indices(token_bounds), None], token_bounds


def extract_features(words: pa.Array) -> pa.Array:
    """Return the lowercased prefix features of the words, grouped by prefix length."""
    padded = pc.binary_join_element_wise(
        pc.utf8_lower(words.cast(pa.string())), "", " "
    )
    return pa.concat_arrays(
        [pc.utf8_slice_codeunits(padded, 0, n) for n in FEATURE_LENGTHS]
    )


class ForwardBackward:
    """Vectorised forward-backward pass over a batch of sequences.

    Each token has a 2 x 2 potential matrix indexed by previous and current tag. Messages are
    cumulative products of these matrices, so two prefix scans compute them for any sequence length.
    The matrix for a sequence's first token ignores the previous tag.
    """

    def __init__(self, emissions: np.ndarray, is_first: np.ndarray, coupling: float):
        potentials = np.ones((2, 2, len(emissions)))
        potentials[1, 1] = np.where(is_first, 1.0, np.exp(min(coupling, _MAX_LOG_ODDS)))
        potentials[:, 1] *= np.exp(emissions.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        forward = scan(potentials, _normalised_matmul)[0]
        backward = scan(
            potentials[..., ::-1], lambda acc, x: _normalised_matmul(x, acc)
        )
        prev_alpha = np.full_like(forward, 0.5)
        beta = np.ones_like(forward)
        prev_alpha[:, 1:] = (forward / forward.sum(axis=0))[:, :-1]
        beta[:, :-1] = backward.sum(axis=1)[:, ::-1][:, 1:]
        forward_scores = prev_alpha[:, None] * potentials
        pair_scores = forward_scores * beta
        self.log_partition_terms = np.log(forward_scores.sum(axis=(0, 1)))
        clean_to_toxic, self.coupled_marginals = pair_scores[:, 1] / pair_scores.sum(
            axis=(0, 1)
        )
        self.toxic_marginals = clean_to_toxic + self.coupled_marginals


def _normalised_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply batches of 2 x 2 matrices, rescaling to avoid overflow and underflow."""
    product = left[:, :1] * right[0] + left[:, 1:] * right[1]
    product /= product[0, 0] + product[1, 1]
    return product


@dataclass(frozen=True)
class Tagger:
    """CRF model parameters. Unknown features have zero weight."""

    features: list[str]
    weights: list[float]
    bias: float
    coupling: float

    def marginals(self, tokens: pa.Array, bounds: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each token in a batch of sequences is toxic."""
        encoded = pc.dictionary_encode(tokens)
        feature_ids = pc.index_in(
            extract_features(encoded.dictionary), pa.array(self.features, pa.string())
        )
        weights = np.append(self.weights, 0.0)[feature_ids.fill_null(-1).to_numpy()]
        word_scores = self.bias + weights.reshape(len(FEATURE_LENGTHS), -1).sum(axis=0)
        emissions = word_scores[encoded.indices.to_numpy()]
        is_first = is_run_start(parent_indices(bounds))
        return ForwardBackward(emissions, is_first, self.coupling).toxic_marginals


def fit_tagger(
    tokens: pa.Array,
    tags: np.ndarray,
    bounds: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> Tagger:
    """Fit the CRF by maximising log-likelihood minus ``l2_penalty`` times half the squared L2 norm.

    Sequences are weighted by ``sample_weights``. Only features of toxic tokens get model weights.
    """
    encoded = pc.dictionary_encode(tokens)
    word_ids = encoded.indices.to_numpy()
    all_features = extract_features(encoded.dictionary)
    features = pc.unique(extract_features(pc.unique(tokens.filter(tags)))).sort()
    feature_ids = (
        pc.index_in(all_features, features).fill_null(len(features)).to_numpy()
    )
    token_weights = sample_weights[parent_indices(bounds)]
    is_first = is_run_start(parent_indices(bounds))
    pair_weights = token_weights * ~is_first
    n_toxic_pairs = pair_weights @ (tags & np.roll(tags, 1))

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, coupling, weights = *params[:2], np.append(params[2:], 0)
        emissions = (
            bias
            + weights[feature_ids]
            .reshape(len(FEATURE_LENGTHS), -1)
            .sum(axis=0)[word_ids]
        )
        emissions = emissions.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        posterior = ForwardBackward(emissions, is_first, coupling)
        nll = (
            token_weights @ (posterior.log_partition_terms - emissions * tags)
            - coupling * n_toxic_pairs
        )
        residuals = token_weights * (posterior.toxic_marginals - tags)
        word_grad = np.tile(np.bincount(word_ids, residuals), len(FEATURE_LENGTHS))
        feature_grad = np.bincount(feature_ids, word_grad, len(features) + 1)[:-1]
        coupling_grad = pair_weights @ posterior.coupled_marginals - n_toxic_pairs
        gradient = np.append([residuals.sum(), coupling_grad], feature_grad)
        return nll + l2_penalty * params @ params / 2, gradient + l2_penalty * params

    initial_params = np.zeros(2 + len(features))
    initial_params[0] = np.log(
        (token_weights @ tags + 0.001) / (token_weights.sum() + 1)
    )
    # Precondition so that parameters shared by many toxic tokens take proportionally smaller steps.
    toxic_by_word = np.tile(
        np.bincount(word_ids, token_weights * tags), len(FEATURE_LENGTHS)
    )
    support = np.bincount(feature_ids, toxic_by_word, len(features) + 1)[:-1]
    fitted_params = minimise(
        loss,
        initial_params,
        1 / (1 + np.append(np.full(2, token_weights @ tags), support)),
    )
    return Tagger(
        features.to_pylist(), fitted_params[2:].tolist(), *fitted_params[:2].tolist()
    )


def minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    scale: np.ndarray | float = 1.0,
    n_steps: int = 40,
) -> np.ndarray:
    """Minimise a convex function with L-BFGS.

    ``loss`` returns the value and gradient, and ``scale`` is a diagonal preconditioner.
    """
    params, (value, gradient), history = initial_params, loss(initial_params), []
    for _ in range(n_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = direction * scale
        for step, grad_diff in history[-1:]:
            direction *= step @ grad_diff / (grad_diff @ (grad_diff * scale))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while -gradient @ direction > 1e-6 * (abs(value) + 1):
            new_value, new_gradient = loss(params + direction)
            if new_value <= value + 1e-4 * gradient @ direction:
                break
            direction /= 4
        else:
            break
        if direction @ (new_gradient - gradient) > 0:
            history = [*history[-9:], (direction, new_gradient - gradient)]
        params = params + direction
        value = new_value
        gradient = new_gradient
    return params


def summarise_marginals(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Aggregate token marginals into one row of calibration features per text.

    The features are an intercept and the ``log1p`` of: the expected toxic token count, overall and
    in the most toxic window; the percentage of toxic tokens; and the text length in windows.
    """
    text_ids = parent_indices(bounds)
    prefix_sums = np.append(0, np.cumsum(marginals))
    expected_toxic = np.diff(prefix_sums[bounds])
    n_tokens = np.diff(bounds)
    window_ends = np.minimum(
        np.arange(len(marginals)) + _DENSE_WINDOW_TOKENS, bounds[text_ids + 1]
    )
    window_max = np.zeros(len(n_tokens))
    np.maximum.at(window_max, text_ids, prefix_sums[window_ends] - prefix_sums[:-1])
    toxic_pct = 100 * expected_toxic / np.maximum(n_tokens, 1)
    features = np.log1p(
        [expected_toxic, window_max, toxic_pct, n_tokens / _DENSE_WINDOW_TOKENS]
    )
    return np.column_stack([np.ones(len(n_tokens)), *features])


def fit_calibration(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> list[float]:
    """Fit a logistic regression that predicts labels from :func:`summarise_marginals` features.

    One clean, empty text is always added, so a model with no training data flags nothing as toxic.
    """
    empty_features = summarise_marginals(np.zeros(0), np.array([0, 0]))
    features = np.vstack(
        [features.reshape(-1, empty_features.shape[1]), empty_features]
    )
    is_toxic, sample_weights = np.append(is_toxic, False), np.append(
        sample_weights, 1.0
    )
    l2_penalty = np.append(0.01, np.full(empty_features.shape[1] - 1, 0.5))

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        value = (
            sample_weights @ (np.logaddexp(0, logits) - logits * is_toxic)
            + l2_penalty @ weights**2 / 2
        )
        return (
            value,
            features.T @ (sample_weights * (_logistic(logits) - is_toxic))
            + l2_penalty * weights,
        )

    return minimise(
        loss, np.zeros(len(l2_penalty)), 1 / sample_weights.sum(), n_steps=200
    ).tolist()


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def token_batches(batches: Iterable[pa.Array]) -> Iterator[pa.RecordBatch]:
    """Yield the lowercased ``tokens`` of each text."""
    classes = character_classes()
    for texts in rebatch_texts(batches, _BATCH_BYTES):
        tokens, _, bounds = tokenize(texts, classes)
        yield pa.record_batch({"tokens": to_list_array(pc.utf8_lower(tokens), bounds)})


def mark_batches(
    batches: Iterable[pa.ListArray], markers: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield a ``marked`` mask per token list, flagging tokens with any feature in ``markers``."""
    for sequences in batches:
        encoded = pc.dictionary_encode(sequences.flatten())
        bounds = sequences.offsets.to_numpy()
        is_marker = pc.is_in(
            extract_features(encoded.dictionary), pa.array(markers, pa.string())
        )
        has_marker = (
            is_marker.to_numpy(zero_copy_only=False)
            .reshape(len(FEATURE_LENGTHS), -1)
            .any(axis=0)
        )
        marked = to_list_array(
            has_marker[encoded.indices.to_numpy()], bounds - bounds[0]
        )
        yield pa.record_batch({"marked": marked})


def summary_batches(
    batches: Iterable[pa.Array], tagger: Tagger
) -> Iterator[pa.RecordBatch]:
    """Yield the ``summary`` features of each text, as computed by :func:`summarise_marginals`."""
    classes = character_classes()
    for texts in rebatch_texts(batches, _BATCH_BYTES):
        tokens, _, bounds = tokenize(texts, classes)
        features = summarise_marginals(tagger.marginals(tokens, bounds), bounds)
        yield pa.record_batch({"summary": features.tolist()})


def score_batches(
    batches: Iterable[pa.Array], tagger: Tagger, scale: list[float]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's toxicity ``score`` and ``toxic_spans`` (runs of likely toxic tokens)."""
    classes = character_classes()
    for texts in rebatch_texts(batches, _BATCH_BYTES):
        tokens, offsets, bounds = tokenize(texts, classes)
        marginals = tagger.marginals(tokens, bounds)
        toxic_idx = np.flatnonzero(marginals >= 0.5)
        text_ids = np.searchsorted(bounds, toxic_idx, "right")
        is_span_start = is_run_start(
            toxic_idx - np.arange(len(toxic_idx))
        ) | is_run_start(text_ids)
        first_idx = toxic_idx[is_span_start]
        last_idx = toxic_idx[np.roll(is_span_start, -1)]
        spans = {
            "start": offsets[first_idx, 0].astype(np.int32),
            "end": offsets[last_idx, 1].astype(np.int32),
            "score": np.maximum.reduceat(
                marginals[toxic_idx], np.flatnonzero(is_span_start)
            ),
        }
        spans_by_text = to_list_array(
            pa.record_batch(spans).to_struct_array(), np.searchsorted(first_idx, bounds)
        )
        scores = _logistic(summarise_marginals(marginals, bounds) @ scale)
        yield pa.record_batch({"score": scores, "toxic_spans": spans_by_text})
