"""Text deobfuscation: restore words obfuscated by leetspeak, spacing or repeated letters.

Obfuscation is modeled as a noisy channel. Each observed character may map to a letter, a word
boundary or nothing, each at some cost, and these candidates form a lattice. Viterbi decoding finds
the most likely path under the channel model combined with a character n-gram model of the corpus.
"""

from __future__ import annotations

import re
import string
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from spendscope.llm.texts import (
    BoundedCache,
    document_text,
    flatten_bytes,
    lower_ascii,
    map_texts,
    chunk_texts,
    split_words,
)

# Maps digits and symbols to the letters they commonly replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Characters commonly inserted between the letters of a word.
SEPARATORS = " .-_*/~,'"

# Channel model costs, in nats.
LEET_COST = 2.0
SEPARATOR_COST = 0.5
ISOLATED_SEPARATOR_COST = 4.0
DOUBLE_LETTER_COST = 5.0
TRIPLE_LETTER_COST = 4.0
INNER_GAP_COST = 3.0

# The character model uses 4-grams. Its symbols are a word boundary, a-z, and "any other letter".
NGRAM_ORDER = 4
GAP, OTHER_LETTER = 0, 27
ALPHABET_SIZE = 28
NUM_CONTEXTS = ALPHABET_SIZE ** (NGRAM_ORDER - 1)
CHAR_TO_SYMBOL = {
    letter: index for index, letter in enumerate(" " + string.ascii_lowercase)
}

SYMBOLS_PER_BATCH = 2**21
# A span of letters with no consecutive repeats needs no decoding.
UNAMBIGUOUS_SPAN_PATTERN = re.compile(r"(?!.*(.)\1)([^\W\d_]+)[.,;:?]?")
# Matches a repeated character, a run of non-repeating letters, or any other single character.
CHAR_RUN_PATTERN = re.compile(r"((.)\2+|(?:([^\W\d_])(?!\3))+|.)", re.DOTALL)
# Matches three or more space-separated characters. Their spaces become part of the lattice.
SPACED_WORD_PATTERN = re.compile(r" (\S \S(?: \S)+)(?=[^\w\s]*(?: |$))")
JOINER = "\0"


@dataclass(frozen=True)
class CharacterModel:
    """Fixed-size table of each symbol's cost in nats, given the previous three in its word."""

    costs: array

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> CharacterModel:
        """Build a model from 4-gram counts, with Witten-Bell interpolation across all orders."""
        probs = np.full(ALPHABET_SIZE, 1 / ALPHABET_SIZE)
        for order in range(1, NGRAM_ORDER + 1):
            ngram_counts = counts.reshape(-1, *[ALPHABET_SIZE] * order).sum(axis=0)
            num_types = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
            probs = (ngram_counts + num_types * probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + num_types
            )
        return cls(array("f", -np.log(probs).ravel()))

    def decode(self, span: str) -> str:
        """Return the words on the lowest-cost path through a lowercase span's lattice.

        A Viterbi state is the last three symbols of the current word. Each state stores its best
        cost and the letters on its best path, as a linked list.
        """
        costs = self.costs
        get_symbol = CHAR_TO_SYMBOL.get
        states = {0: (0.0, None)}
        for candidates in _build_lattice(span):
            next_states: dict[int, tuple] = {}
            for prev_context, (path_cost, path) in states.items():
                for letters, channel_cost in candidates:
                    context = prev_context
                    cost = path_cost + channel_cost
                    for letter in letters:
                        ngram = context * ALPHABET_SIZE + get_symbol(
                            letter, OTHER_LETTER
                        )
                        cost += costs[ngram] if ngram else 0.0
                        context = 0 if letter == " " else ngram % NUM_CONTEXTS
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = (cost, (letters, path))
            states = next_states
        backtrace, path = [], states[0][1]
        while path:
            letters, path = path
            backtrace.append(letters)
        return " ".join("".join(reversed(backtrace)).split())


class Deobfuscator:
    """Deobfuscates full texts. Spans are decoded independently, so results are cached per span."""

    def __init__(self, model: CharacterModel) -> None:
        def decode_span(span: str) -> str:
            unambiguous = UNAMBIGUOUS_SPAN_PATTERN.fullmatch(span)
            if unambiguous:
                return unambiguous[2]
            decoded = (model.decode(part.replace(JOINER, " ")) for part in span.split())
            return " ".join(filter(None, decoded))

        self._words = BoundedCache(decode_span)

    def restore(self, text: str) -> str:
        """Return the deobfuscated words in lowercase, separated by single spaces."""
        return self.restore_all(pa.array([text.encode()]))[0].as_py()

    def restore_all(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate an array of binary texts; the batch version of :meth:`restore`."""
        spans, text_indices = split_words(
            pa.array(map(_normalize_spans, texts.to_pylist()), pa.string())
        )
        spans = spans.view(pa.string()).dictionary_encode()
        decoded = map(
            self._words.__getitem__, spans.dictionary.to_numpy(zero_copy_only=False)
        )
        words = pa.array(decoded, pa.string()).take(spans.indices)
        has_words = pc.binary_length(words).to_numpy() > 0
        offsets = text_indices[has_words].searchsorted(np.arange(len(texts) + 1))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, words.filter(has_words)), " "
        )


def fit_character_model(documents: DataFrame) -> CharacterModel:
    """Fit a character model on the 4-gram counts of all words in the corpus."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER, np.int64)
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                for ngrams in _iter_ngrams(chunk):
                    counts += np.bincount(ngrams, minlength=len(counts))
        observed = np.flatnonzero(counts)
        yield pa.record_batch([observed, counts[observed]], ["gram", "count"])

    texts = documents.select(document_text().cast("binary").alias("text"))
    partial_counts = texts.mapInArrow(count_ngrams, "gram long, count long")
    ngrams, totals = (
        partial_counts.filter("gram > 0").groupBy("gram").sum("count").toArrow().columns
    )
    counts = np.zeros(ALPHABET_SIZE**NGRAM_ORDER)
    counts[ngrams.to_numpy()] = totals.to_numpy()
    return CharacterModel.from_counts(counts)


def deobfuscate_text(text: Column, model: CharacterModel) -> Column:
    """Decode a text column to its most likely words, lowercased, without digits or punctuation."""
    return map_texts(Deobfuscator(model).restore_all, text, "string")


def _normalize_spans(text: bytes) -> str:
    """Normalize and lowercase the text, joining each spaced-out word into a single span."""
    lowered = unicodedata.normalize("NFKC", text.decode(errors="replace")).lower()
    padded = " " + lowered.replace("\n", "  ")
    return SPACED_WORD_PATTERN.sub(
        lambda match: " " + match[1].replace(" ", JOINER), padded
    )


def _iter_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield batches of integer-encoded n-grams. The context resets at each word boundary."""
    data, _ = flatten_bytes(
        pc.binary_join_element_wise(b" " * NGRAM_ORDER, lower_ascii(texts), b" ", b"")
    )
    byte_to_symbol = [CHAR_TO_SYMBOL.get(chr(byte), GAP) for byte in range(128)] + [
        OTHER_LETTER
    ] * 128
    continuation_bytes = bytes(range(0x80, 0xC0))
    symbols = data.tobytes().translate(bytes(byte_to_symbol), continuation_bytes)
    for start in range(0, len(symbols) - NGRAM_ORDER + 1, SYMBOLS_PER_BATCH):
        window = np.frombuffer(
            symbols[start : start + SYMBOLS_PER_BATCH + NGRAM_ORDER - 1], np.uint8
        )
        num_ngrams = len(window) - NGRAM_ORDER + 1
        context = np.zeros(num_ngrams, np.uint16)
        for offset in range(NGRAM_ORDER - 1):
            symbol = window[offset : offset + num_ngrams]
            context = (context * ALPHABET_SIZE + symbol) * (symbol != GAP)
        yield context.astype(np.int32) * ALPHABET_SIZE + window[NGRAM_ORDER - 1 :]


def _build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the ``(letters, cost)`` candidates for each run in a span, then a word boundary."""
    runs = [run for run, *_ in CHAR_RUN_PATTERN.findall(span)]
    has_letters = any(map(str.isalpha, span))
    for index, run in enumerate(runs):
        character = run[0]
        if character.isalpha() or unicodedata.category(character).startswith("M"):
            is_repeat = run[1:2] == character
            yield (
                _repetition_candidates(character, len(run), 0.0)
                if is_repeat
                else [(run, 0.0)]
            )
        elif unicodedata.category(character) == "Cf":
            yield [("", 0.0)]
        elif not has_letters:
            yield [(" ", 0.0)]
        else:
            yield _symbol_candidates(runs, index)
    yield [(" ", 0.0)]


def _symbol_candidates(runs: list[str], index: int) -> list[tuple[str, float]]:
    """Return candidates for a symbol among letters: word boundary, separator or leetspeak."""
    symbol = runs[index][0]
    letters = LEET_SUBSTITUTIONS.get(runs[index][0], "")
    if index in (0, len(runs) - 1):
        candidates = [(" ", 0.0)]
        letters = "" if symbol in SEPARATORS else letters
    elif symbol not in SEPARATORS:
        candidates = [(" ", INNER_GAP_COST)]
    elif _is_repeated_separator(
        symbol, runs[max(index - 2, 0) : index][::-1], runs[index + 1 : index + 3]
    ):
        candidates = [("", SEPARATOR_COST), (" ", INNER_GAP_COST)]
    else:
        candidates = [(" ", 0.0), ("", ISOLATED_SEPARATOR_COST)]
    for letter in letters:
        candidates += _repetition_candidates(letter, len(runs[index]), LEET_COST)
    return candidates


def _is_repeated_separator(separator: str, *sides: list[str]) -> bool:
    """Return whether the separator recurs on either side after one (possibly repeated) character."""
    return any(
        len(side) == 2 and len(set(side[0])) == 1 and side[1][0] == separator
        for side in sides
    )


def _repetition_candidates(
    letter: str, run_length: int, cost: float
) -> list[tuple[str, float]]:
    """Return candidates for a letter run. Doubles are usually intended; longer runs rarely are."""
    if run_length == 1:
        return [(letter, cost)]
    if run_length == 2:
        return [(letter * 2, cost), (letter, cost + DOUBLE_LETTER_COST)]
    return [(letter, cost), (letter * 2, cost), (letter * 3, cost + TRIPLE_LETTER_COST)]
