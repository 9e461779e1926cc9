"""Toxicity scoring with a sentence-level SVM and a subsequence string kernel.

The kernel between two sentences is the sum of the subsequence kernel over their words, so an insult
is still detected when extra letters are inserted. Preprocessing strips non-letters from words and
joins spaced-out letters. The Nyström method approximates the kernel with features from a few hundred
landmark words, and a linear SVM is trained on them. A document's score is driven by its most toxic
sentences. Scoring needs no shuffle, and each distinct word in a batch is evaluated once.

Short subsequences are a weak signal for words that are heavily padded or split in two, so learned
insults are also matched as full subsequences, with arbitrary gaps and across a space.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from market_lake.llm.batches import (
    to_list_array,
    as_numpy,
    mix64,
    concat_ranges,
    split_words,
    with_batch_columns,
)
from market_lake.llm.columns import to_valid_utf8
from market_lake.llm.disguises import SpellingMatches, find_obfuscated_spellings
from market_lake.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from market_lake.llm.training import sample_labelled_docs

# Minimum number of consecutive single letters that are joined into one word.
_MIN_SPELLED_OUT_LETTERS = 4
# Text without sentence-ending punctuation is split into chunks of this many words.
_MAX_SENTENCE_WORDS = 32
# Training starts with this many sentences per class and adds up to as many hard negatives per pass.
_WORKING_SET, _PASSES = 2500, 3
# Pseudocount of clean occurrences, so that rare spellings aren't flagged as toxic by chance.
_PRESUMED_CLEAN = 5
# Padding is detected through character n-grams that never occur in clean words.
_CHAR_NGRAM_KERNEL = SubsequenceKernel((4,), 0)


class Sentences(NamedTuple):
    """Dictionary-encoded sentences.

    Sentence ``i`` belongs to text ``rows[i]`` and spans ``lengths[i]`` codes from ``starts[i]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the word values of each sentence."""
        return np.add.reduceat(word_values[self.codes], self.starts)

    def spellings(self, target_words: list[str]) -> Iterator[SpellingMatches]:
        """Find spellings of the target words. Matches may span the chunks of a long sentence."""
        joinable = np.ones(len(self.codes), bool)
        text_continues = np.diff(self.rows, append=-1) == 0
        joinable[self.starts + self.lengths - 1] = text_continues & (
            self.lengths == _MAX_SENTENCE_WORDS
        )
        return find_obfuscated_spellings(
            target_words, self.vocabulary, self.codes, joinable
        )


@dataclass(frozen=True)
class SentenceClassifier:
    """A fitted SVM, stored as one coefficient per landmark plus a bias.

    ``insults`` maps words that are toxic on their own to their scores. Benign words can contain the
    same letters, so a match is not treated as obfuscation if it occurs in clean texts
    (``harmless``), or if it is padded and all its character n-grams occur in them (``clean_runs``).
    """

    landmarks: LandmarkIndex
    coefficients: np.ndarray
    bias: float
    insults: dict[str, float] = field(default_factory=dict)
    harmless: frozenset[str] = frozenset()
    clean_runs: frozenset[int] = frozenset()

    def margins(self, sentences: Sentences) -> np.ndarray:
        """Return each sentence's SVM margin: about 1 or more if toxic, -1 or less if clean."""
        word_scores = self.landmarks.combined(sentences.vocabulary, self.coefficients)
        return (
            sentences.sums(word_scores)
            + self._disguised(sentences, word_scores)
            + self.bias
        )

    def evidence(self, sentences: Sentences, num_texts: int) -> np.ndarray:
        """Return per-text features: max margin, log toxic sentence count, log length, intercept."""
        margins = self.margins(sentences).clip(-1, 2)
        max_margin = np.full(num_texts, -1.0)
        np.maximum.at(max_margin, sentences.rows, margins)
        log_toxic_count = np.log1p(
            np.bincount(sentences.rows, margins.clip(0, 1), num_texts)
        )
        log_length = np.log1p(
            np.bincount(sentences.rows, sentences.lengths, num_texts) / 100
        )
        return np.c_[max_margin, log_toxic_count, log_length, np.ones(num_texts)]

    def _disguised(self, sentences: Sentences, word_scores: np.ndarray) -> np.ndarray:
        """Return each sentence's largest margin gain from scoring an obfuscated match as its insult.

        The insult's score is multiplied by the kernel decay once per ``len(insult)`` skipped letters.
        """
        gains = np.zeros(len(sentences.starts))
        insults = list(self.insults)
        for insult_idx, firsts, lasts, texts, skipped in sentences.spellings(insults):
            insult = insults[insult_idx]
            score = self.insults[insult] * self.landmarks.kernel.decay ** (
                skipped / len(insult)
            )
            first_score = word_scores[sentences.codes[firsts]]
            last_score = word_scores[sentences.codes[lasts]]
            gain = score - first_score - last_score * (lasts > firsts)
            gain[self._innocent(texts, skipped > 0)] = 0
            np.maximum.at(
                gains, sentences.starts.searchsorted(firsts, "right") - 1, gain
            )
        return gains

    def _innocent(self, texts: pa.Array, is_padded: np.ndarray) -> np.ndarray:
        vocabulary, codes, rows = split_words(texts)
        word_indices, ngrams, _ = next(
            _CHAR_NGRAM_KERNEL.subsequences(vocabulary.take(codes))
        )
        is_unseen = [ngram not in self.clean_runs for ngram in ngrams.tolist()]
        all_ngrams_clean = np.bincount(rows[word_indices], is_unseen, len(texts)) == 0
        return (is_padded & all_ngrams_clean) | [
            text in self.harmless for text in texts.to_pylist()
        ]


class ToxicityModel(NamedTuple):
    """A sentence classifier and the Platt scaling weights that map its output to a probability."""

    machine: SentenceClassifier
    calibration: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = 6000,
    max_example_chars: int = 20_000,
    landmarks: int = 512,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Fit a toxicity model on labelled sentences or documents, inferring sentence labels first.

    The sample collected to the driver is bounded: up to ``max_examples`` texts are sampled, and
    those longer than ``max_example_chars`` are dropped. See ``sample_labelled_docs`` for null,
    duplicate and conflicting labels. Unless both classes occur, every text gets the same score.
    """
    sample = sample_labelled_docs(docs, labels, label, max_examples, key, text)
    examples = sample.filter(length("text") <= max_example_chars).toArrow()
    examples = examples.group_by(["text", "label"]).aggregate([])
    examples = examples.sort_by([("text", "ascending"), ("label", "ascending")])
    is_toxic = as_numpy(examples["label"]) == 1
    sentences = split_sentences(examples["text"].combine_chunks())
    classifier = _fit_sentence_classifier(
        sentences, is_toxic[sentences.rows], kernel, landmarks
    )
    return ToxicityModel(
        classifier,
        _fit_platt_scaling(classifier.evidence(sentences, len(examples)), is_toxic),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic. Null or empty text scores as clean."""

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[tuple]:
        for texts in batches:
            features = model.machine.evidence(split_sentences(texts), len(texts))
            yield (_sigmoid(features @ model.calibration),)

    return with_batch_columns(docs, to_valid_utf8(text), score_batches, "score double")


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences of lowercase, letters-only words, blanking consecutive repeats."""
    tokens, codes, rows = split_words(pc.replace_substring(texts, "\n", " . "))
    ends_sentence = as_numpy(pc.match_substring_regex(tokens, r"[.!?]\PL*$"))[codes]
    words = pc.replace_substring_regex(pc.utf8_lower(tokens), r"\PL+", "")

    is_letter = (as_numpy(pc.utf8_length(words)) == 1)[codes]
    run_bounds = np.flatnonzero(
        np.diff(np.where(is_letter, rows, -1), prepend=-2, append=-2)
    )
    is_spelled_out = is_letter[run_bounds[:-1]] & (
        np.diff(run_bounds) >= _MIN_SPELLED_OUT_LETTERS
    )
    run_starts = run_bounds[:-1][is_spelled_out]
    run_lengths = np.diff(run_bounds)[is_spelled_out]
    letter_indices = concat_ranges(run_starts, run_lengths)
    joined = pc.binary_join(
        to_list_array(words.take(codes[letter_indices]), run_lengths),
        pa.scalar("", words.type),
    )
    codes = codes.copy()
    codes[run_starts] = len(words) + np.arange(len(run_starts))
    encoded = pa.concat_arrays(
        [pa.array([""], words.type), words, joined]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()[1:][codes]

    is_start = np.diff(rows, prepend=-1) != 0
    is_start[1:] |= ends_sentence[:-1]
    positions = np.arange(len(codes), dtype=np.int32)
    starts = np.flatnonzero(
        (positions - np.maximum.accumulate(positions * is_start)) % _MAX_SENTENCE_WORDS
        == 0
    )
    codes[1:][(codes[1:] == codes[:-1]) & ~is_start[1:]] = 0
    lengths = np.diff(starts, append=len(codes))
    return Sentences(encoded.dictionary, codes, starts, lengths, rows[starts])


def _fit_sentence_classifier(
    sentences: Sentences,
    in_toxic_text: np.ndarray,
    kernel: SubsequenceKernel,
    landmark_count: int,
) -> SentenceClassifier:
    toxic_ids, clean_ids, word_toxicity = _label_sentences(sentences, in_toxic_text)
    if not len(toxic_ids) or not len(clean_ids):
        return SentenceClassifier(
            LandmarkIndex(kernel, pa.array([], pa.string())), np.zeros(0), -1.0
        )
    variants, targets = _augment_insults(sentences, toxic_ids, word_toxicity)
    # Add the most frequent variants (mostly half-words) as landmarks so features can separate them.
    top_codes = np.argsort(-np.bincount(variants.codes), kind="stable")[
        : landmark_count // 8
    ]
    words = _select_landmark_words(
        sentences, toxic_ids, word_toxicity, kernel, landmark_count - len(top_codes)
    )
    variant_words = variants.vocabulary.take(top_codes).cast(words.type)
    landmarks = LandmarkIndex(kernel, pa.concat_arrays([words, variant_words]))
    eigvals, eigvecs = np.linalg.eigh(landmarks.similarities(landmarks.words))
    whitening = eigvecs[:, eigvals > 1e-6] / np.sqrt(eigvals[eigvals > 1e-6])

    features = np.vstack(
        [*_nystrom_features(variants, np.arange(len(targets)), landmarks, whitening)]
    )
    # Hard negative mining: clean sentences are plentiful and mostly easy, so add only margin violators.
    new_ids = np.r_[toxic_ids[:_WORKING_SET], clean_ids[:_WORKING_SET]]
    clean_ids = clean_ids[_WORKING_SET:]
    for _ in range(_PASSES):
        features = np.vstack(
            [features, *_nystrom_features(sentences, new_ids, landmarks, whitening)]
        )
        targets = np.r_[targets, np.where(np.isin(new_ids, toxic_ids), 1.0, -1.0)]
        weights = _fit_svm(features, targets)
        classifier = SentenceClassifier(
            landmarks, whitening @ weights[:-1], weights[-1]
        )
        margins = classifier.margins(sentences)[clean_ids]
        num_hard_negatives = min(_WORKING_SET, np.count_nonzero(margins > -1))
        new_ids, clean_ids = np.split(
            clean_ids[np.argsort(-margins, kind="stable")], [num_hard_negatives]
        )
    return _with_insult_lexicon(classifier, sentences, toxic_ids, in_toxic_text)


def _with_insult_lexicon(
    classifier: SentenceClassifier,
    sentences: Sentences,
    toxic_ids: np.ndarray,
    in_toxic_text: np.ndarray,
) -> SentenceClassifier:
    """Add a lexicon of words that are classified as toxic on their own, where the labels agree."""
    clean_counts = _count_words(sentences, np.flatnonzero(~in_toxic_text))
    words = sentences.vocabulary.filter(
        _count_words(sentences, toxic_ids) > clean_counts + _PRESUMED_CLEAN
    )
    scored_words = zip(
        words.to_pylist(), classifier.landmarks.combined(words, classifier.coefficients)
    )
    insults = {
        word: score
        for word, score in scored_words
        if word and score + classifier.bias > 0
    }
    _, ngrams, _ = next(
        _CHAR_NGRAM_KERNEL.subsequences(sentences.vocabulary.filter(clean_counts > 0))
    )
    allowlist = set()
    is_clean = np.repeat(~in_toxic_text, sentences.lengths)
    for matches in sentences.spellings(list(insults)):
        allowlist.update(matches.texts.filter(is_clean[matches.firsts]).to_pylist())
    return replace(
        classifier,
        insults=insults,
        harmless=frozenset(allowlist),
        clean_runs=frozenset(ngrams.tolist()),
    )


def _label_sentences(sentences: Sentences, in_toxic_text: np.ndarray) -> tuple:
    """Return deduplicated, shuffled indices of toxic and clean sentences, and per-word toxicity.

    Any sentence that occurs in a clean text is labelled clean. Most of a toxic text is benign too,
    so only the sentences containing its highest-scoring words are labelled toxic.
    """
    word_hashes = mix64(np.arange(1, len(sentences.vocabulary) + 1, dtype=np.uint64))
    _, unique_ids, inverse = np.unique(
        sentences.sums(word_hashes), return_index=True, return_inverse=True
    )
    is_clean = (np.bincount(inverse, ~in_toxic_text) > 0)[inverse]
    word_toxicity = _score_word_toxicity(
        sentences, unique_ids[~is_clean[unique_ids]], unique_ids[is_clean[unique_ids]]
    )

    sentence_max = (
        np.maximum.reduceat(word_toxicity[sentences.codes], sentences.starts)
        * ~is_clean
    )
    text_max = np.zeros(sentences.rows.max(initial=0) + 1)
    np.maximum.at(text_max, sentences.rows, sentence_max)
    is_toxic = ~is_clean & (sentence_max >= 0.8 * text_max[sentences.rows])
    return (
        unique_ids[np.unique(inverse[is_toxic])],
        unique_ids[is_clean[unique_ids]],
        word_toxicity,
    )


def _count_words(sentences: Sentences, sentence_ids: np.ndarray) -> np.ndarray:
    codes = sentences.codes[
        concat_ranges(sentences.starts[sentence_ids], sentences.lengths[sentence_ids])
    ]
    return np.bincount(codes, minlength=len(sentences.vocabulary))


def _score_word_toxicity(
    sentences: Sentences, candidate_ids: np.ndarray, clean_ids: np.ndarray
) -> np.ndarray:
    """Score each word by its character n-gram most specific to the candidate toxic sentences."""
    candidate_counts = _count_words(sentences, candidate_ids)
    clean_counts = _count_words(sentences, clean_ids)
    word_toxicity = np.zeros(len(sentences.vocabulary))
    for rows, hashes, _ in SubsequenceKernel((4, 5, 6, 7), 0).subsequences(
        sentences.vocabulary
    ):
        ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
        toxic_freq = np.bincount(ngram_ids, candidate_counts[rows])
        clean_freq = np.bincount(ngram_ids, clean_counts[rows])
        np.maximum.at(
            word_toxicity,
            rows,
            (toxic_freq / (toxic_freq + clean_freq + _PRESUMED_CLEAN))[ngram_ids],
        )
    return word_toxicity


def _select_landmark_words(
    sentences: Sentences,
    toxic_ids: np.ndarray,
    word_toxicity: np.ndarray,
    kernel: SubsequenceKernel,
    count: int,
) -> pa.Array:
    """Select landmarks: half are the most toxic words, half similar words to distinguish from them."""
    scores = word_toxicity * _count_words(sentences, toxic_ids) ** 0.1
    top_codes = np.argsort(-scores, kind="stable")[: count // 2]
    similarity = LandmarkIndex(kernel, sentences.vocabulary.take(top_codes)).combined(
        sentences.vocabulary, scores[top_codes] ** 4
    )
    similarity *= np.bincount(sentences.codes, minlength=len(similarity)) ** 0.25
    similarity[top_codes] = np.inf
    return sentences.vocabulary.take(np.argsort(-similarity, kind="stable")[:count])


def _augment_insults(
    sentences: Sentences, toxic_ids: np.ndarray, word_toxicity: np.ndarray
) -> tuple[Sentences, np.ndarray]:
    """Generate extra examples and +1/-1 targets from the most toxic word of some toxic sentences.

    The word with a random letter inserted is labelled toxic. Each half of the word is labelled clean.
    """
    rng, variants = np.random.default_rng(0), []
    for sentence_id in toxic_ids[: _WORKING_SET // 4]:
        codes = sentences.codes[sentences.starts[sentence_id] :][
            : sentences.lengths[sentence_id]
        ]
        word = sentences.vocabulary[codes[word_toxicity[codes].argmax()]].as_py()
        insert_at = rng.integers(1, max(2, len(word)))
        midpoint = (len(word) + 1) // 2
        obfuscated = (
            word[:insert_at] + rng.choice(list(ascii_lowercase)) + word[insert_at:]
        )
        variants += [obfuscated, word[:midpoint], word[midpoint:]]
    augmented = split_sentences(pa.array(variants))
    return augmented, np.where(augmented.rows % 3 == 0, 1.0, -1.0)


def _nystrom_features(
    sentences: Sentences,
    sentence_ids: np.ndarray,
    landmarks: LandmarkIndex,
    whitening: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield batches of Nyström features for the given sentences, with an intercept column."""
    for start in range(0, len(sentence_ids), 500):
        batch = sentence_ids[start : start + 500]
        lengths = sentences.lengths[batch]
        codes = sentences.codes[concat_ranges(sentences.starts[batch], lengths)]
        word_sims = landmarks.similarities(sentences.vocabulary.take(codes))
        sentence_sims = [
            rows.sum(axis=0) for rows in np.split(word_sims, np.cumsum(lengths)[:-1])
        ]
        yield np.c_[sentence_sims @ whitening, np.ones(len(batch))].astype(np.float32)


def _fit_svm(
    features: np.ndarray, targets: np.ndarray, l2_penalty: float = 0.3
) -> np.ndarray:
    """Minimise the squared hinge loss by Newton steps with a line search (Keerthi and DeCoste)."""
    weights, ridge = np.zeros(features.shape[1], np.float32), l2_penalty * np.eye(
        features.shape[1]
    )

    def loss(w: np.ndarray) -> float:
        return (
            np.sum((1 - targets * (features @ w)).clip(min=0) ** 2) + l2_penalty * w @ w
        )

    for _ in range(20):
        is_support = targets * (features @ weights) < 1
        support = features[is_support]
        support_targets = targets[is_support].astype(np.float32)
        step = (
            np.linalg.solve(support.T @ support + ridge, support_targets @ support)
            - weights
        )
        new_weights = min(
            ((weights + step / 2**i).astype(np.float32) for i in range(5)), key=loss
        )
        if loss(new_weights) > loss(weights) * (1 - 1e-4):
            break
        weights = new_weights
    return weights


def _fit_platt_scaling(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on Platt's smoothed labels, which keep the weights finite."""
    num_toxic = is_toxic.sum()
    num_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    weights = np.zeros(features.shape[1])
    ridge = 0.01 * np.eye(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + ridge
        weights += np.linalg.solve(
            hessian, (targets - probs) @ features - ridge @ weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))
