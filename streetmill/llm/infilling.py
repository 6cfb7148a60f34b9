"""Fill-in-the-middle (FIM) transformation of documents (Bavarian et al., 2022) and its inverse.

Each text is split into prefix, middle and suffix, and the middle is moved to the end. All bytes in a part shift by the
same amount, so the transformation is vectorised over a batch. A difference array records the change in shift at each
split point, its cumulative sum gives the per-byte shift, and a single scatter builds the outputs. A gather with the
same shifts restores the texts.

No shuffle is needed. Indices are computed block by block, so memory use for a long text is only a few times its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat_ws,
    conv,
    lit,
    sha2,
    substring,
)

from streetmill.llm import arrays
from streetmill.llm.texts import ByteBatch, binary_array
from streetmill.operators.columns import unique_column_name

BLOCK_BYTES = 1 << 16
UNITS = ("line", "character")

_PREFIX, _MIDDLE, _SUFFIX = range(3)
# Output order of the parts for each FIM form.
_PART_ORDER_BY_FORM = {
    "plain": (_PREFIX, _MIDDLE, _SUFFIX),
    "psm": (_PREFIX, _SUFFIX, _MIDDLE),
    "spm": (_SUFFIX, _PREFIX, _MIDDLE),
}
_PLAIN, _PSM, _SPM = range(3)
_PART_ORDERS = np.array(list(_PART_ORDER_BY_FORM.values()))
_EXAMPLE_FIELDS = {
    "n_units": "long",
    "form": "string",
    "prefix_chars": "long",
    "middle_chars": "long",
    "output": "binary",
}


@dataclass(frozen=True)
class SentinelTokens:
    """Marker tokens written before each part. They must not overlap, or adjacent text could make parsing ambiguous."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        tokens = astuple(self)
        overlaps = (
            b.startswith(a[offset:])
            for a, b in product(tokens, tokens)
            for offset in range(1, len(a))
        )
        if any(a in b for a, b in permutations(tokens, 2)) or any(overlaps):
            raise ValueError("no marker may hold another, or end as any begins")

    def encoded(self) -> list[bytes]:
        return [token.encode() for token in astuple(self)]

    def find_in(self, texts: pa.Array) -> np.ndarray:
        """Return the byte offset of each marker's first occurrence in each text, or -1 if absent."""
        return np.column_stack(
            [
                pc.find_substring(texts, marker).fill_null(-1)
                for marker in self.encoded()
            ]
        )


def fill_in_middle(
    docs: DataFrame,
    *,
    unit: str = "line",
    rate_percent: int = 100,
    spm_percent: int = 50,
    seed: int = 7,
    markers: SentinelTokens = SentinelTokens(),
) -> DataFrame:
    """Add a FIM training example (``output``) and its format (``form``) to every row.

    A text of ``n_units`` lines or characters is split at two random unit boundaries, giving a prefix and a middle of
    ``prefix_chars`` and ``middle_chars`` code points. ``rate_percent`` of the texts are transformed: ``spm_percent``
    of those as suffix-prefix-middle (``spm``) and the rest as prefix-suffix-middle (``psm``). All random draws derive
    from the SHA-256 of ``seed`` and ``doc_id``, so results are independent of partitioning and task retries.

    Texts that are null, empty or contain a marker stay ``plain``, with null sizes; a null text gives an empty output.
    A null ``doc_id`` is hashed as an empty string, and duplicate rows each get an example. Invalid UTF-8 bytes are
    moved like any other. Existing output columns are overwritten and all others preserved. Empty input gives an empty
    result.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}")
    digest = sha2(concat_ws("", lit(f"{seed}:"), "doc_id"), 256)
    draws = array(
        *(
            conv(substring(digest, start, 8), 16, 10).cast("bigint")
            for start in (1, 9, 17, 25)
        )
    )
    build_batch = partial(
        _build_fim_batch,
        unit=unit,
        rate_percent=rate_percent,
        spm_percent=spm_percent,
        markers=markers,
    )
    fim_col = unique_column_name("example", docs)
    fim_df = docs.withColumn(
        fim_col,
        _apply_arrow_udf(
            build_batch,
            ", ".join(map(" ".join, _EXAMPLE_FIELDS.items())),
            "text",
            draws,
        ),
    )
    fields = {name: col(fim_col)[name] for name in _EXAMPLE_FIELDS}
    return fim_df.withColumns(
        fields | {"output": fields["output"].cast("string")}
    ).drop(fim_col)


def restore_texts(
    examples: DataFrame, markers: SentinelTokens = SentinelTokens()
) -> DataFrame:
    """Add or overwrite ``text``, rebuilt from ``output`` and ``form`` alone, or null if the two are inconsistent."""
    restored = _apply_arrow_udf(
        partial(_restore_batch, markers=markers), "binary", "output", col("form")
    )
    return examples.withColumn("text", restored.cast("string"))


def _apply_arrow_udf(
    function: Callable[[pa.Array, pa.Array], pa.Array],
    return_type: str,
    text: str,
    other: Column,
) -> Column:
    def map_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, other_values in batches:
            for chunk in arrays.slice_by_size(texts):
                yield function(texts[chunk], other_values[chunk])

    return arrow_udf(map_batches, return_type)(col(text).cast("binary"), other)


class _PartLayout:
    """Maps text parts to output offsets, given the part ``sizes`` in bytes and each text's form index."""

    def __init__(self, sizes: np.ndarray, forms: np.ndarray, markers: SentinelTokens):
        self._markers = markers.encoded()
        self._is_marked = forms != _PLAIN
        marker_sizes = np.outer(self._is_marked, list(map(len, self._markers)))
        self._sources = arrays.lengths_to_offsets(sizes.ravel())
        self._written = arrays.lengths_to_offsets(
            np.take_along_axis(marker_sizes + sizes, _PART_ORDERS[forms], 1).ravel()
        )
        self._marker_starts = np.take_along_axis(
            self._written[:-1].reshape(-1, 3), _PART_ORDERS[forms].argsort(), 1
        )
        self._shift_changes = np.diff(
            (self._marker_starts + marker_sizes).ravel() - self._sources[:-1], prepend=0
        )

    def scatter(self, texts: np.ndarray) -> pa.Array:
        outputs = np.empty(self._written[-1], np.uint8)
        for block, targets in self._targets():
            outputs[targets] = texts[block]
        for starts, marker in zip(
            self._marker_starts[self._is_marked].T, self._markers
        ):
            outputs[starts[:, None] + np.arange(len(marker))] = np.frombuffer(
                marker, np.uint8
            )
        return binary_array(outputs, self._written[::3]).cast(pa.binary())

    def gather(self, outputs: np.ndarray) -> pa.Array:
        texts = np.empty(self._sources[-1], np.uint8)
        for block, targets in self._targets():
            texts[block] = outputs[targets]
        return binary_array(texts, self._sources[::3]).cast(pa.binary())

    def _targets(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield a slice for each block of input bytes, with the output offset of every byte in it."""
        shift = 0
        for start in range(0, self._sources[-1], BLOCK_BYTES):
            end = min(start + BLOCK_BYTES, self._sources[-1])
            part_slice = slice(*np.searchsorted(self._sources, [start, end]))
            differences = np.zeros(end - start, np.int64)
            differences[0] = shift
            np.add.at(
                differences,
                self._sources[part_slice] - start,
                self._shift_changes[part_slice],
            )
            shifts = np.cumsum(differences, out=differences)
            shift = shifts[-1]
            yield slice(start, end), np.arange(start, end) + shifts


def _build_fim_batch(
    texts: pa.Array,
    draws: pa.Array,
    unit: str,
    rate_percent: int,
    spm_percent: int,
    markers: SentinelTokens,
) -> pa.StructArray:
    raw = ByteBatch.of(texts)
    draws = draws.flatten().to_numpy().reshape(-1, 4)
    starts, ends = raw.bounds[:-1], raw.bounds[1:]
    is_plain = (
        (starts == ends)
        | (markers.find_in(texts) >= 0).any(axis=1)
        | (draws[:, 2] % 100 >= rate_percent)
    )
    forms = np.select([is_plain, draws[:, 3] % 100 < spm_percent], [_PLAIN, _SPM], _PSM)

    is_continuation_byte = raw.data.view(np.int8) < -64
    is_unit_start = (
        np.roll(raw.data == ord("\n"), 1) if unit == "line" else ~is_continuation_byte
    )
    is_unit_start[starts[starts < ends]] = True
    unit_offsets = _count_true_before(is_unit_start, raw.bounds)
    unit_counts = np.diff(unit_offsets)
    split_points = _find_nth_true(
        is_unit_start,
        unit_offsets[:-1, None] + np.sort(draws[:, :2] % (unit_counts[:, None] + 1)),
    )

    part_bounds = np.column_stack([starts, split_points, ends])
    char_counts = np.diff(
        part_bounds - _count_true_before(is_continuation_byte, part_bounds)
    )
    prefix_chars, middle_chars = (
        pa.array(char_counts[:, part], mask=is_plain) for part in (_PREFIX, _MIDDLE)
    )
    outputs = _PartLayout(np.diff(part_bounds), forms, markers).scatter(raw.data)
    columns = [
        unit_counts,
        pa.array(list(_PART_ORDER_BY_FORM)).take(forms),
        prefix_chars,
        middle_chars,
        outputs,
    ]
    return pa.StructArray.from_arrays(columns, list(_EXAMPLE_FIELDS))


def _restore_batch(
    outputs: pa.Array, form_names: pa.Array, markers: SentinelTokens
) -> pa.Array:
    raw = ByteBatch.of(outputs)
    forms = (
        pc.index_in(form_names, pa.array(list(_PART_ORDER_BY_FORM)))
        .fill_null(-1)
        .to_numpy()
    )
    lengths = np.diff(raw.bounds)
    part_orders = _PART_ORDERS[forms]
    part_bounds = np.column_stack(
        [np.take_along_axis(markers.find_in(outputs), part_orders, 1), lengths]
    )
    sizes = np.take_along_axis(np.diff(part_bounds), part_orders.argsort(), 1) - list(
        map(len, markers.encoded())
    )
    is_valid_fim = (
        (forms > _PLAIN) & (part_bounds[:, 0] == 0) & (sizes >= 0).all(axis=1)
    )
    sizes[~is_valid_fim] = np.outer(lengths[~is_valid_fim], [1, 0, 0])
    texts = _PartLayout(sizes, np.where(is_valid_fim, forms, _PLAIN), markers).gather(
        raw.data
    )
    return pc.if_else(
        pc.and_(outputs.is_valid(), is_valid_fim | (forms == _PLAIN)), texts, None
    )


def _iter_mask_positions(mask: np.ndarray) -> Iterator[np.ndarray]:
    return (
        start + np.flatnonzero(mask[start : start + BLOCK_BYTES])
        for start in range(0, len(mask), BLOCK_BYTES)
    )


def _count_true_before(mask: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return sum(
        (np.searchsorted(indices, positions) for indices in _iter_mask_positions(mask)),
        np.zeros_like(positions),
    )


def _find_nth_true(mask: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the index of the n-th true value for each zero-based rank, or ``len(mask)`` for a rank past the last."""
    positions = np.full(ranks.shape, len(mask))
    for indices in _iter_mask_positions(mask):
        in_block = (ranks >= 0) & (ranks < len(indices))
        positions[in_block] = indices[ranks[in_block]]
        ranks = ranks - len(indices)
    return positions
