"""Deobfuscate leetspeak, letter spacing and character repetition with a noisy channel model.

Each input character has up to five interpretations: itself, one of two letters it resembles, a
deletion, or the start of a multi-character glyph. Together these form a lattice. The Viterbi
algorithm finds the path that minimizes the cost of the restored letters under a character language
model plus the obfuscation cost. The model resets at every word boundary, so whitespace-delimited
spans are decoded independently. Short spans from many texts are decoded in one vectorized batch.
Long spans are decoded individually, without splitting, using the same rules for the same result.

Fullwidth, bold, script and circled letters and digits are unambiguous and are normalized first.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from readloom.llm.arrays import (
    iter_chunks,
    classify_code_points,
    to_code_points,
    iter_text_blocks,
    concat_ranges,
    transform_texts,
    segment_sums,
    make_text_udf,
    from_code_points,
)

# Maps digits, symbols and Cyrillic or Greek homoglyphs to the letters they may represent.
HOMOGLYPHS = {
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
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "<": "c",
    "#": "h",
    "€": "e",
    "£": "l",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "α": "a",
    "ι": "i",
    "ο": "o",
    "υ": "u",
}
# Maps sequences of non-letter characters to the letters they resemble.
MULTI_CHAR_GLYPHS = {
    "/\\": "a",
    "/-\\": "a",
    "|3": "b",
    "|)": "d",
    "|=": "f",
    "|-|": "h",
    "|<": "k",
    "|\\/|": "m",
    "|\\|": "n",
    "()": "o",
    "[]": "o",
    "|>": "p",
    "|2": "r",
    "|_|": "u",
    "\\/": "v",
    "\\/\\/": "w",
    "><": "x",
}
# Characters inserted between the letters of a word to obfuscate it.
SEPARATORS = ".-_*/\\~^'`,:·\u00ad\u200b\u200c\u200d"

# Costs are negative natural log probabilities, quantized to integers so that sums are exact.
UNITS_PER_NAT = 64
HOMOGLYPH_COST = 2 * UNITS_PER_NAT
SEPARATOR_COST = 1 * UNITS_PER_NAT
DOUBLING_COST = 6 * UNITS_PER_NAT
ELONGATION_COST = UNITS_PER_NAT // 4

# Unlike punctuation, these characters are rare next to a letter, so keeping them there is penalized.
SIGNS_RARE_IN_WORDS = "0123456789@$"
SIGN_IN_WORD_COST = 5 * UNITS_PER_NAT

# Obfuscation never spans non-space whitespace, or a space or ideographic full stop after two letters.
SAFE_SPLIT_PATTERN = re.compile(r"[^\S ]|(?<=[^\W\d_\u2460-\u24ff]{2})[ 。]")

# The model predicts a symbol from the previous three. Symbol 0 is a word boundary, 1 to 26 are a to
# z, and all other letters share the remaining five.
NUM_SYMBOLS = 32
NUM_STATES = NUM_SYMBOLS**3
NO_SYMBOL = -1
NO_ARC = -1

# Arc indices for deleting a character and for starting a multi-character glyph.
SKIPPING_ARC, DRAWING_ARC = 3, 4
_SKIP_ONLY_COSTS = [NO_ARC, NO_ARC, NO_ARC, 0, NO_ARC]
_MAX_GLYPH_LENGTH = max(map(len, MULTI_CHAR_GLYPHS))

# Maximum span length for vectorized decoding, and the bit width that holds those spans' path costs.
_LONGEST_ABREAST = 256
_TOTAL_BITS = 20
_STEP_CACHE_SIZE = 1 << 14
_POSITIONS_PER_BATCH = 1 << 16

_MAX_GAP = 3
# Unicode decomposition tags for styled character variants.
_STYLE_DECOMPOSITION_TAGS = ("<wide>", "<font>", "<circle>", "<square>")
_OTHER, _BLANK, _SEPARATOR, _SYMBOL, _LETTER, _FOREIGN_LETTER = range(6)


class Lattice(NamedTuple):
    """The ``symbols`` and ``costs`` of five arcs per position. Missing arcs have cost ``NO_ARC``.

    A path through a multi-character glyph must skip its remaining ``strokes`` characters at no
    cost. Positions form consecutive spans of the given ``sizes``.
    """

    symbols: np.ndarray
    costs: np.ndarray
    strokes: np.ndarray
    sizes: np.ndarray

    def only(self, positions: np.ndarray | slice, sizes: np.ndarray) -> Lattice:
        """Return a lattice of the selected positions, grouped into spans of the given sizes."""
        return Lattice(*(column[positions] for column in self[:3]), sizes)


@dataclass(frozen=True)
class CharacterModel:
    """Character language model with costs indexed by ``state * NUM_SYMBOLS + symbol``."""

    costs: np.ndarray

    def restore(self, text: Column | str) -> Column:
        """Return the most likely original text. Unobfuscated text is kept; null becomes empty.

        Ties are broken alphabetically on the last three letters before the paths merge, with word
        boundaries sorting first, and then in favor of keeping the character as written.
        """

        def restore_batch(texts: pa.Array) -> pa.Array:
            return from_code_points(*self.restore_codes(*to_code_points(texts)))

        return make_text_udf(
            lambda texts: transform_texts(texts, restore_batch, SAFE_SPLIT_PATTERN),
            "string",
        )(text)

    def restore_codes(
        self, codes: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply ``restore`` to texts in the format returned by ``to_code_points``."""
        restored = classify_code_points(codes, _normalize_styled_char, np.uint32)
        positions, lattice = build_lattice(restored)
        arcs = self.best_arcs(lattice)
        changed = np.flatnonzero(arcs)
        positions = positions[changed]
        symbols = lattice.symbols[changed, arcs[changed]]
        keep_mask = np.ones(len(codes), bool)
        restored[positions] = symbols + (ord("a") - 1)
        keep_mask[positions] = symbols != NO_SYMBOL
        return restored[keep_mask], segment_sums(keep_mask, lengths)

    def best_arcs(self, lattice: Lattice) -> np.ndarray:
        """Return the arc at each position on the minimum-cost path through its span."""
        is_short = lattice.sizes <= _LONGEST_ABREAST
        stops = np.cumsum(lattice.sizes)
        if is_short.all():
            return self._abreast(lattice)
        arcs = np.zeros(len(lattice.costs), np.int8)
        in_short_span = np.repeat(is_short, lattice.sizes)
        arcs[in_short_span] = self._abreast(
            lattice.only(in_short_span, lattice.sizes[is_short])
        )
        advance = lru_cache(_STEP_CACHE_SIZE)(self._advance)
        for stop, size in zip(stops[~is_short], lattice.sizes[~is_short]):
            span = slice(stop - size, stop)
            arcs[span] = _decode_single_span(
                lattice.only(span, np.array([size])), advance
            )
        return arcs

    def _advance(
        self, paths: tuple, packed_row: bytes, is_last: bool
    ) -> tuple[tuple, tuple]:
        """Run one Viterbi step and return the surviving paths and their (path, arc) backpointers.

        Path costs are stored relative to the minimum so that repetitive spans reuse cached steps.
        """
        *arcs, glyph_skip = np.frombuffer(packed_row, np.int16).tolist()
        symbols = arcs[: DRAWING_ARC + 1]
        costs = arcs[DRAWING_ARC + 1 :]
        best = {}
        for backpointer, (state, to_skip, path_cost) in enumerate(paths):
            for arc, cost in enumerate(_SKIP_ONLY_COSTS if to_skip else costs):
                if cost == NO_ARC:
                    continue
                next_state, next_cost = state, path_cost + cost
                if (symbol := symbols[arc]) != NO_SYMBOL:
                    next_cost += self.costs.item(state * NUM_SYMBOLS + symbol)
                    next_state = (
                        (state * NUM_SYMBOLS + symbol) % NUM_STATES if symbol else 0
                    )
                next_skip = glyph_skip if arc == DRAWING_ARC else max(to_skip - 1, 0)
                node = (0, 0) if is_last else (next_state, next_skip)
                if node not in best or next_cost < best[node][0]:
                    best[node] = next_cost, backpointer, arc
        min_cost = min(best.values())[0]
        nodes = sorted(best)
        next_paths = tuple((*node, best[node][0] - min_cost) for node in nodes)
        return next_paths, tuple(best[node][1:] for node in nodes)

    def _abreast(self, lattice: Lattice) -> np.ndarray:
        is_last = np.zeros(len(lattice.costs), bool)
        is_last[np.cumsum(lattice.sizes) - 1] = True
        pos = np.cumsum(lattice.sizes) - lattice.sizes
        state = path_cost = backpointer = to_skip = np.zeros(len(pos), np.int64)
        steps = []
        while len(pos):
            costs = lattice.costs[pos]
            costs[to_skip > 0] = _SKIP_ONLY_COSTS
            path, arc = np.nonzero(costs != NO_ARC)
            pos = pos[path]
            state = state[path]
            backpointer = backpointer[path]
            symbol = lattice.symbols[pos, arc]
            ngram = state * NUM_SYMBOLS + symbol
            path_cost = (
                path_cost[path]
                + costs[path, arc]
                + self.costs[ngram] * (symbol != NO_SYMBOL)
            )
            state = (
                np.where(symbol == NO_SYMBOL, state, ngram % NUM_STATES * (symbol > 0))
                * ~is_last[pos]
            )
            to_skip = np.where(
                arc == DRAWING_ARC, lattice.strokes[pos], to_skip[path] - 1
            )
            to_skip = to_skip.clip(0) * ~is_last[pos]
            # Keep only the minimum-cost path into each state.
            node = (pos * NUM_STATES + state) * _MAX_GLYPH_LENGTH + to_skip
            order = np.argsort(node << _TOTAL_BITS | path_cost, kind="stable")
            best = order[np.diff(node[order], prepend=-1) > 0]
            steps.append((pos[best], arc[best], backpointer[best]))
            backpointer = np.flatnonzero(~is_last[pos[best]])
            active = best[backpointer]
            pos = pos[active] + 1
            state = state[active]
            path_cost = path_cost[active]
            to_skip = to_skip[active]
        arcs = np.zeros(len(is_last), np.int8)
        selected = np.zeros(0, np.int64)
        for pos, arc, backpointer in reversed(steps):
            selected = np.concatenate([selected, np.flatnonzero(is_last[pos])])
            arcs[pos[selected]] = arc[selected]
            selected = backpointer[selected]
        return arcs


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character 4-gram model on all texts, smoothed with Witten-Bell interpolation.

    Null and empty texts are ignored. If the corpus has no letters, all symbols are equally likely.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_STATES * NUM_SYMBOLS, np.int64)
        for _, texts in iter_chunks(batches):
            for _, block in iter_text_blocks(texts, SAFE_SPLIT_PATTERN):
                ngrams = symbols = classify_code_points(
                    to_code_points(block)[0], _char_to_symbol, np.int32
                )
                for _ in range(3):
                    ngrams = np.roll(ngrams * (symbols > 0), 1) * NUM_SYMBOLS + symbols
                counts += np.bincount(ngrams, minlength=len(counts))
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_ngrams, "gram BIGINT, count BIGINT"
    )
    ngrams, totals = (
        partial_counts.filter("gram > 0").groupBy("gram").sum("count").toArrow().columns
    )
    counts = np.bincount(ngrams.to_numpy(), totals.to_numpy(), NUM_STATES * NUM_SYMBOLS)
    probability = np.full((1, NUM_SYMBOLS), 1 / NUM_SYMBOLS)
    for context_length in range(4):
        ngram_counts = counts.reshape(
            -1, NUM_SYMBOLS**context_length, NUM_SYMBOLS
        ).sum(axis=0)
        n_distinct = np.count_nonzero(ngram_counts, axis=1, keepdims=True).clip(1)
        lower_order = np.tile(probability, (len(ngram_counts) // len(probability), 1))
        probability = (ngram_counts + n_distinct * lower_order) / (
            ngram_counts.sum(axis=1, keepdims=True) + n_distinct
        )
    # A probability floor keeps one unseen letter from outweighing any number of obfuscation costs.
    probability = 0.9999 * probability + 0.0001 / NUM_SYMBOLS
    costs = np.rint(-UNITS_PER_NAT * np.log(probability)).astype(np.int16).ravel()
    # Consecutive word boundaries count as one.
    costs[0] = 0
    return CharacterModel(costs)


def build_lattice(codes: np.ndarray) -> tuple[np.ndarray, Lattice]:
    """Return the positions and lattice of all ambiguous spans that contain a letter."""
    char_classes = classify_code_points(codes, _classify_char, np.uint8)
    is_letter = char_classes >= _LETTER
    is_whitespace = char_classes == _BLANK
    is_spacing = _letter_spacing_mask(codes, char_classes)
    is_inserted = is_spacing | (
        (char_classes == _SEPARATOR)
        & ~np.roll(is_whitespace, 1)
        & ~np.roll(is_whitespace, -1)
    )
    # Setting this bit converts ASCII letters to lowercase.
    casefolded = codes | is_letter * np.uint32(0x20)
    is_repeated = (char_classes >= _SYMBOL) & (casefolded == np.roll(casefolded, 1))
    glyph_symbols, glyph_skips = _match_glyphs(
        codes, np.flatnonzero(~(is_letter | is_whitespace))
    )
    is_ambiguous = (
        is_inserted
        | is_repeated
        | (glyph_symbols > 0)
        | (char_classes == _SYMBOL)
        | (char_classes == _FOREIGN_LETTER)
    )

    # Each span includes its terminating whitespace character.
    ends = np.flatnonzero(is_whitespace & ~is_spacing)
    ambiguous_spans = np.flatnonzero(
        np.bincount(ends.searchsorted(np.flatnonzero(is_ambiguous)))
    )
    sizes = np.diff(ends, prepend=-1)[ambiguous_spans]
    starts = ends[ambiguous_spans] + 1 - sizes
    has_letter = segment_sums(is_letter[concat_ranges(starts, sizes)], sizes) > 0
    starts = starts[has_letter]
    sizes = sizes[has_letter]
    positions = concat_ranges(starts, sizes)

    symbol_mappers = [
        _char_to_symbol,
        lambda c: _homoglyph_symbol(c, 0),
        lambda c: _homoglyph_symbol(c, 1),
        lambda _: NO_SYMBOL,
    ]
    char_symbols = [
        classify_code_points(codes[positions], mapper, np.int8)
        for mapper in symbol_mappers
    ]
    symbols = np.column_stack([*char_symbols, glyph_symbols[positions]])
    costs = np.where(symbols > 0, np.int16(HOMOGLYPH_COST), np.int16(NO_ARC))
    costs[:, 0] = np.int16(SIGN_IN_WORD_COST) * _in_word_sign_mask(
        codes[positions], char_classes[positions], is_spacing[positions]
    )
    is_elongated = is_repeated & (np.roll(is_repeated, 1) | np.roll(is_repeated, -1))
    costs[:, SKIPPING_ARC] = np.select(
        [is_elongated[positions], is_repeated[positions], is_inserted[positions]],
        [ELONGATION_COST, DOUBLING_COST, SEPARATOR_COST],
        NO_ARC,
    )
    return positions, Lattice(symbols, costs, glyph_skips[positions], sizes)


def _decode_single_span(span: Lattice, advance: Callable) -> np.ndarray:
    """Return the arcs of the minimum-cost path through a single span of any length."""
    size = len(span.costs)
    paths = ((0, 0, 0),)
    steps = []
    interned = {}
    for start in range(0, size, _POSITIONS_PER_BATCH):
        batch = slice(start, start + _POSITIONS_PER_BATCH)
        rows = np.column_stack([column[batch] for column in span[:3]]).astype(np.int16)
        for pos, packed_row in enumerate(
            rows.view(f"V{rows[0].nbytes}").ravel().tolist(), start + 1
        ):
            paths, backpointers = advance(paths, packed_row, pos == size)
            steps.append(interned.setdefault(backpointers, backpointers))
    arcs, path = bytearray(size), 0
    for pos in reversed(range(size)):
        path, arcs[pos] = steps[pos][path]
    return np.frombuffer(arcs, np.int8)


def _in_word_sign_mask(
    codes: np.ndarray, char_classes: np.ndarray, is_spacing: np.ndarray
) -> np.ndarray:
    """Flag runs of ``SIGNS_RARE_IN_WORDS`` next to a letter, directly or across letter spacing."""
    is_sign = classify_code_points(codes, SIGNS_RARE_IN_WORDS.__contains__, bool)
    starts, stops = (
        np.flatnonzero(np.diff(is_sign | is_spacing, prepend=False)).reshape(-1, 2).T
    )
    has_adjacent_letter = (char_classes[starts - 1] >= _LETTER) | (
        char_classes[stops] >= _LETTER
    )
    is_sign[
        concat_ranges(
            starts[~has_adjacent_letter], (stops - starts)[~has_adjacent_letter]
        )
    ] = False
    return is_sign


def _letter_spacing_mask(codes: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Flag the spaces and separators within each run of three or more isolated characters."""
    is_letter = char_classes >= _LETTER
    isolated = np.flatnonzero(
        (char_classes >= _SYMBOL) & ~np.roll(is_letter, 1) & ~np.roll(is_letter, -1)
    )
    starts = isolated[:-1] + 1
    widths = np.diff(isolated) - 1
    widths[widths > _MAX_GAP] = 0
    gap_positions = concat_ranges(starts, widths)
    separator_counts = segment_sums(
        (codes[gap_positions] == ord(" "))
        | (char_classes[gap_positions] == _SEPARATOR),
        widths,
    )
    is_gap = np.pad((widths > 0) & (separator_counts == widths), 1)
    in_run = is_gap[1:-1] & (is_gap[:-2] | is_gap[2:])
    mask = np.zeros(len(codes), bool)
    mask[concat_ranges(starts[in_run], widths[in_run])] = True
    return mask


def _match_glyphs(
    codes: np.ndarray, sign_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol and remaining length of the longest glyph starting at each position.

    ``sign_positions`` indexes the characters that are neither letters nor whitespace.
    """
    glyph_symbols, glyph_skips = np.zeros((2, len(codes)), np.int8)
    candidate_starts = sign_positions[:-1][np.diff(sign_positions) == 1]
    for glyph in sorted(MULTI_CHAR_GLYPHS, key=len):
        starts = candidate_starts
        for offset, character in enumerate(glyph):
            starts = starts[codes[starts + offset] == ord(character)]
        glyph_symbols[starts], glyph_skips[starts] = (
            _char_to_symbol(MULTI_CHAR_GLYPHS[glyph]),
            len(glyph) - 1,
        )
    return glyph_symbols, glyph_skips


def _normalize_styled_char(character: str) -> int:
    normalized = unicodedata.normalize("NFKC", character)
    is_styled = (
        unicodedata.decomposition(character).startswith(_STYLE_DECOMPOSITION_TAGS)
        and len(normalized) == 1
    )
    return ord(
        normalized
        if is_styled and normalized.isascii() and normalized.isalnum()
        else character
    )


def _char_to_symbol(character: str) -> int:
    if not character.isalpha():
        return 0
    lowercase = character.lower()[0]
    return (
        ord(lowercase) - ord("a") + 1
        if "a" <= lowercase <= "z"
        else 27 + ord(lowercase) % 5
    )


def _homoglyph_symbol(character: str, index: int) -> int:
    return _char_to_symbol(HOMOGLYPHS.get(character, "")[index : index + 1])


def _classify_char(character: str) -> int:
    if character in HOMOGLYPHS:
        return _FOREIGN_LETTER if character.isalpha() else _SYMBOL
    if character in SEPARATORS:
        return _SEPARATOR
    if character.isspace():
        return _BLANK
    return _LETTER if character.isalpha() else _OTHER
