"""Language identification using unigram models over a shared public vocabulary, marginalized over segmentations.

Each language has its own probabilities for the pieces of a fixed byte-level vocabulary. The likelihood
of a word is the sum, over all its segmentations, of the product of the piece probabilities, computed
with the forward algorithm on the word's lattice (Kudo, 2018). The probabilities are fitted by
expectation-maximisation (EM) on the word counts of all labelled documents.

The posterior only ranks the known languages; it does not show that any of them fits. Each text is therefore also
compared with an untrained background model: the better of a uniform distribution over pieces and one over 27 characters.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelwatch.functions.arrow import to_list_array
from gavelwatch.llm.frames import materialize_large, sanitize_text
from gavelwatch.llm.vocabularies import ByteBpeVocabulary
from gavelwatch.llm.words import (
    Words,
    map_by_pattern,
    each_alone,
    lengths_to_offsets,
    to_python_strings,
    iter_text_blocks,
)
from gavelwatch.sources.scratch import release

UNDETERMINED = "und"

# The model is shipped to every task. At four bytes per piece and language, it takes 50 MB at this limit.
MAX_LANGUAGES = 256

# A word is a run of letters and combining marks, with no length limit.
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]*"

# Fast path: most words contain only plain Latin letters and just need trimming and lowercasing.
_PLAIN_WORD_PATTERN = r"\s*[A-Za-zÀ-ÖØ-öø-ÿ]{1,64}"

# Per-byte log-likelihood of text drawn uniformly from the 26 Latin letters and the space.
_RANDOM_BYTE_LOG_PROB = -np.log(27)

# Additive smoothing pseudo-count per piece and language, and the target lattice size in cells times languages.
_SMOOTHING = 0.01
_LATTICE_CELLS = 2**19


@dataclass(frozen=True)
class PieceTrie:
    """Byte trie of the vocabulary pieces. ``keys[n]`` holds the key ``256 * parent + byte`` of node ``n + 1``."""

    keys: pd.Index
    piece_ids: np.ndarray

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "PieceTrie":
        """Build the trie. The vocabulary must contain a piece for every single byte."""
        nodes: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = nodes.setdefault(256 * node + byte, len(nodes) + 1)
            terminal_nodes.append(node)
        piece_ids = np.full(len(nodes) + 1, -1, np.int32)
        piece_ids[terminal_nodes] = np.arange(len(pieces))
        return cls(pd.Index(list(nodes)), piece_ids)


class SegmentationLattice:
    """Lattice of all segmentations of a batch of words. Each word has a cell before each byte and one after the last."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        # The vocabulary marks the start of a word with a space. The newline is only padding for the last cell.
        data = np.frombuffer(
            "".join(f" {word}\n" for word in to_python_strings(words)).encode(),
            np.uint8,
        )
        bounds = lengths_to_offsets(pc.binary_length(words).to_numpy() + 2)
        self.firsts = bounds[:-1]
        self.lasts = bounds[1:] - 1
        self.size = len(data)
        is_last = np.zeros(self.size, bool)
        is_last[self.lasts] = True

        # Each edge is a piece spanning two cells of a word. The trie traversal is vectorized over all start cells.
        cells = np.flatnonzero(~is_last).astype(np.int32)
        edges = []
        length = 0
        nodes = np.zeros(len(cells), np.int64)
        while len(cells):
            nodes = trie.keys.get_indexer(256 * nodes + data[cells + length]) + 1
            length += 1
            ids = trie.piece_ids[nodes]
            edges.append([cells[ids >= 0], cells[ids >= 0] + length, ids[ids >= 0]])
            is_active = (nodes > 0) & ~is_last[cells + length]
            cells, nodes = cells[is_active], nodes[is_active]

        # Group edges into steps by their start offset within the word. No two edges in a step share an end cell.
        edges = np.hstack(edges)
        offsets = np.arange(self.size) - np.repeat(self.firsts, np.diff(bounds))
        step_ids = offsets.astype(np.min_scalar_type(offsets.max()))[edges[0]]
        self._edges = edges.take(np.argsort(step_ids, kind="stable"), axis=1)
        self._steps = lengths_to_offsets(np.bincount(step_ids))

    def forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return, per cell and language, the log of the total probability of all segmentations up to that cell."""
        log_alpha = np.full((self.size, *log_probabilities.shape[1:]), -np.inf)
        log_alpha[self.firsts] = 0
        for step_start, step_end in pairwise(self._steps):
            starts, ends, ids = self._edges[:, step_start:step_end]
            path_scores = log_alpha.take(starts, axis=0) + log_probabilities.take(
                ids, axis=0
            )
            log_alpha[ends] = np.logaddexp(log_alpha.take(ends, axis=0), path_scores)
        return log_alpha

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count in the words under one language's probabilities (forward-backward)."""
        log_alpha = self.forward(log_probabilities)
        # Initializing the backward pass with count / likelihood makes each product below an expected count.
        log_beta = np.full(self.size, -np.inf)
        log_beta[self.lasts] = np.log(word_counts) - log_alpha[self.lasts]
        for step_end, step_start in pairwise(self._steps[::-1]):
            starts, ends, ids = self._edges[:, step_start:step_end]
            np.logaddexp.at(log_beta, starts, log_probabilities[ids] + log_beta[ends])
        starts, ends, ids = self._edges
        return np.bincount(
            ids,
            np.exp(log_alpha[starts] + log_probabilities[ids] + log_beta[ends]),
            len(log_probabilities),
        )


@dataclass(frozen=True)
class LanguageModel:
    """Log priors per language, and log probabilities of shape (pieces, languages). Languages are sorted by name."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    trie: PieceTrie

    @classmethod
    def from_frame(
        cls, df: DataFrame, vocabulary: ByteBpeVocabulary
    ) -> "LanguageModel":
        """Load a model from the output of ``to_frame``. ``vocabulary`` must be the one it was fitted with."""
        rows = df.limit(MAX_LANGUAGES + 1).toArrow().sort_by("lang")
        flat_log_probs = pc.list_flatten(rows["log_probabilities"]).to_numpy()
        if (
            len(rows) > MAX_LANGUAGES
            or len(flat_log_probs) != len(rows) * vocabulary.size
        ):
            raise ValueError("The table is not a language model over this vocabulary")
        log_probs = flat_log_probs.reshape(len(rows), vocabulary.size).T.copy()
        trie = PieceTrie.of(vocabulary.pieces)
        return cls(
            tuple(rows["lang"].to_pylist()),
            rows["log_prior"].to_numpy(),
            log_probs,
            trie,
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame with one row per language, for storage and reuse on unlabelled corpora."""
        columns = [
            pa.array(self.languages, pa.string()),
            self.log_priors,
            to_list_array(self.log_probabilities.T),
        ]
        return spark.createDataFrame(
            pa.table(columns, ["lang", "log_prior", "log_probabilities"])
        )

    def identify(self, text: str = "text") -> Column:
        """Return a struct of ``lang_pred`` (the most probable language), ``score`` (its posterior) and ``gain``.

        ``gain`` is the log-likelihood ratio of that language to the background model, in nats per byte of the text's words.
        """

        def identify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for block in iter_text_blocks(
                pa.record_batch({"text": texts}) for texts in batches
            ):
                yield self._identify(block["text"])

        # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in filters.
        identify_udf = F.arrow_udf(
            identify_language, "lang_pred STRING, score DOUBLE, gain DOUBLE"
        ).asNondeterministic()
        return identify_udf(sanitize_text(text))

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's log-likelihood per language, plus a final column for the uniform piece distribution."""
        n_pieces = len(self.log_probabilities)
        log_probs = np.column_stack(
            [self.log_probabilities, np.full(n_pieces, -np.log(n_pieces), np.float32)]
        )
        scores = np.empty((len(words), log_probs.shape[1]))
        for chunk in _split_lattice_chunks(words, log_probs.shape[1]):
            lattice = SegmentationLattice(words[chunk], self.trie)
            scores[chunk] = lattice.forward(log_probs)[lattice.lasts]
        return scores

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        predictions, (scores, gains) = np.full(
            len(texts), UNDETERMINED, object
        ), np.zeros((2, len(texts)))
        if self.languages:
            words = _extract_letter_words(texts)
            n_bytes = words.totals(pc.binary_length(words.distinct).to_numpy() + 1)
            has_words = n_bytes > 0
            *per_language, uniform = (
                words.totals(column)[has_words]
                for column in self.log_likelihoods(words.distinct).T
            )
            log_joint = np.column_stack(per_language) + self.log_priors
            predictions[has_words] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_words] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            best, background = np.array(
                [
                    log_joint.max(axis=1) - self.log_priors[log_joint.argmax(axis=1)],
                    uniform,
                ]
            )
            gains[has_words] = best / n_bytes[has_words] - np.maximum(
                background / n_bytes[has_words], _RANDOM_BYTE_LOG_PROB
            )
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), scores, gains],
            ["lang_pred", "score", "gain"],
        )


def fit_language_model(
    docs: DataFrame, vocabulary: ByteBpeVocabulary, iterations: int = 3
) -> LanguageModel:
    """Fit a model on the ``text`` of every row with a non-null ``lang``. Duplicate rows are each counted.

    Word counts per language are aggregated in one pass, so each EM iteration reads only the distinct words.
    """
    labelled = docs.where("lang IS NOT NULL").select("lang", sanitize_text())
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The documents are labelled with more than {MAX_LANGUAGES} languages"
        )
    languages = tuple(doc_counts)
    trie = PieceTrie.of(vocabulary.pieces)
    log_priors = np.log(
        [n_docs / sum(doc_counts.values()) for n_docs in doc_counts.values()]
    )

    def build_model(counts: np.ndarray) -> LanguageModel:
        probabilities = (counts + _SMOOTHING) / (counts + _SMOOTHING).sum(axis=0)
        return LanguageModel(
            languages, log_priors, np.log(probabilities).astype(np.float32), trie
        )

    model = build_model(np.zeros((vocabulary.size, len(languages))))
    word_counts = materialize_large(
        labelled.mapInArrow(
            partial(_count_words, languages), "language INT, word STRING, count BIGINT"
        )
        .groupBy("language", "word")
        .agg(F.sum("count").alias("count"))
    )
    for _ in range(iterations):
        piece_counts = (
            word_counts.mapInArrow(
                partial(_compute_expected_counts, model),
                "piece BIGINT, language BIGINT, count DOUBLE",
            )
            .groupBy("piece", "language")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros(model.log_probabilities.shape)
        counts[
            piece_counts["piece"].to_numpy(), piece_counts["language"].to_numpy()
        ] = piece_counts["count"].to_numpy()
        model = build_model(counts)
    release(word_counts)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, based only on its full text.

    Texts that are null or contain no letters get ``und`` with score 0, as does every text if the model
    was fitted without labels. Ties go to the first language by name. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input gives empty output.
    """
    return docs.select("doc_id", model.identify().alias("found")).select(
        "doc_id", "found.lang_pred", "found.score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.8,
    min_gain: float = 0.0,
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language is in ``languages`` (default: all of the model's languages).

    ``min_score`` rejects texts that are ambiguous between languages. ``min_gain`` rejects texts that match no
    language, such as random letters or scripts not seen in training.
    """
    allowed_languages = [
        lang
        for lang in (model.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    return (
        docs.select(F.struct("*").alias("row"), model.identify().alias("found"))
        .where(
            F.col("found.lang_pred").isin(allowed_languages)
            & (F.col("found.score") >= min_score)
        )
        .where(F.col("found.gain") >= min_gain)
        .select("row.*")
    )


def _extract_letter_words(texts: pa.Array) -> Words:
    find_words = regex.compile(_WORD_PATTERN).findall

    def normalize_latin(words: pa.Array) -> pa.ListArray:
        return each_alone(pc.utf8_lower(pc.ascii_ltrim_whitespace(words)))

    def normalize_unicode(words: pa.Array) -> pa.ListArray:
        normalized = (
            unicodedata.normalize("NFC", word).lower()
            for word in to_python_strings(words)
        )
        return pa.array(map(find_words, normalized), pa.list_(pa.string()))

    return Words.of(texts).split(
        lambda words: map_by_pattern(
            words, _PLAIN_WORD_PATTERN, normalize_latin, normalize_unicode
        )
    )


def _split_lattice_chunks(words: pa.Array, n_languages: int) -> list[slice]:
    chunk_ids = (
        lengths_to_offsets(pc.binary_length(words).to_numpy() + 2)[:-1]
        * n_languages
        // _LATTICE_CELLS
    )
    return [
        slice(*span)
        for span in pairwise([*np.unique(chunk_ids, return_index=True)[1], len(words)])
    ]


def _count_words(
    languages: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = _extract_letter_words(block["text"])
        labels = pc.index_in(block["lang"], pa.array(languages, pa.string())).to_numpy()
        for language in np.unique(labels):
            counts = np.bincount(
                words.codes.filter(labels == language).flatten().to_numpy()
            )
            word_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(word_ids), language),
                    "word": words.distinct.take(word_ids),
                    "count": counts[word_ids],
                }
            )


def _compute_expected_counts(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(model.log_probabilities.shape)
    for batch in batches:
        labels = batch["language"].to_numpy()
        for language in np.unique(labels):
            rows = batch.filter(labels == language)
            lattice = SegmentationLattice(rows["word"], model.trie)
            log_probabilities = model.log_probabilities[:, language]
            counts[:, language] += lattice.expected_counts(
                log_probabilities.astype(float), rows["count"].to_numpy()
            )
    pieces, languages = np.nonzero(counts)
    yield pa.record_batch(
        {"piece": pieces, "language": languages, "count": counts[pieces, languages]}
    )
