"""Fill-in-the-middle training texts: move the middle of a text behind its suffix.

A document is cut at two places into prefix, middle and suffix, which are written in a
new order with a marker before each. The cuts follow from the document's id, so a rerun
gives the same texts. The pieces are made with Arrow's compute functions over the units
(code points) of many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.tables import with_outputs

#: Markers before prefix, suffix and middle.
MARKERS = ("<P>", "<S>", "<M>")
#: Bytes of text whose units are handled at once; each needs about 30 bytes of memory. A longer text is taken alone.
SLICE_BYTES = 4_000_000
PLAIN, PSM, SPM = "plain", "psm", "spm"
OUTPUTS = ["form", "prefix_chars", "middle_chars", "output"]


def _draws(doc_id: Column, seed: str) -> list[Column]:
    """Four unsigned 32-bit numbers that follow from the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _units(texts: pa.StringArray) -> pa.ListArray:
    """The code points of each text, as lists over the same bytes."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[:offsets[-1]] if data else np.empty(0, np.uint8)
    starts = np.flatnonzero((raw[offsets[0]:] & 0xC0) != 0x80) + offsets[0]
    units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, offsets[-1]).astype(np.int32)), data)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, offsets), pa.int32()), units)


def rearrange(texts: pa.StringArray, first: pa.Array, second: pa.Array, form: pa.Array,
              markers: Sequence[str] = MARKERS) -> pa.Array:
    """Each text cut after ``first`` and ``second`` units and written in its form."""
    lists = _units(texts)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    ordinals = pc.subtract(pa.array(np.arange(len(units))), pc.take(lists.offsets, parents))
    after_first = pc.greater_equal(ordinals, pc.take(first, parents))
    after_second = pc.greater_equal(ordinals, pc.take(second, parents))
    lengths = pc.list_value_length(lists)
    pieces = []
    for chosen, sizes in ((pc.invert(after_first), first),
                          (pc.and_not(after_first, after_second), pc.subtract(second, first)),
                          (after_second, pc.subtract(lengths, second))):
        ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        pieces.append(pc.binary_join(pa.ListArray.from_arrays(ends, units.filter(chosen)), ""))
    prefix, middle, suffix = pieces
    p, s, m = markers
    psm = pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, "")
    spm = pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, "")
    return pc.if_else(pc.equal(form, PLAIN), texts, pc.if_else(pc.equal(form, SPM), spm, psm))


def _slices(texts: pa.StringArray) -> Iterator[slice]:
    """Runs of whole texts of at most SLICE_BYTES, or a single longer text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(int(np.searchsorted(ends, done + SLICE_BYTES, "right")), start + 1)
        yield slice(start, stop)
        start = stop


def _rearrange_batches(markers: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, plan = batch.column(0), batch.column(1)
            texts = pc.fill_null(plan.field("text"), "")
            for part in _slices(texts):
                count = part.stop - part.start
                first, second, form, text = (x.slice(part.start, count) for x in (
                    plan.field("first"), plan.field("second"), plan.field("form"), texts))
                yield pa.RecordBatch.from_arrays(
                    [row.slice(part.start, count), rearrange(text, first, second, form, markers)], ["row", "output"])

    return run


def fill_in_middle(docs: DataFrame, rearranged: int = 90, suffix_first: int = 20, seed: str = "1",
                   markers: tuple[str, str, str] = MARKERS, keep_text: bool = True) -> DataFrame:
    """``docs`` with form, prefix_chars, middle_chars and output, the text to train on.

    Of 100 documents about ``rearranged`` are cut; of these about ``suffix_first`` in 100
    have form ``spm`` (suffix, prefix, middle), the others ``psm``. The rest, empty and null
    texts and those that hold a marker are ``plain``: their output is the text (empty for a
    null), and their lengths are null. Rows with equal doc_id and text get equal results; a
    null doc_id is an id of its own. Existing columns with the new names are replaced, all
    others pass through (``keep_text`` False leaves out ``text``). An empty table gives no rows.

    Markers must start with a character that none of them holds elsewhere, so that
    :func:`restore` can find them.
    """
    if any(m[:1] in other[1:] or not m for m in markers for other in markers) or len(set(markers)) < 3:
        raise ValueError(f"markers must differ and start with a character found nowhere else in them: {markers}")
    h1, h2, h3, h4 = _draws(F.col("doc_id"), seed)
    text = F.coalesce("text", F.lit(""))
    places = F.char_length(text) + 1
    marked = F.contains(text, F.lit(markers[0])) | F.contains(text, F.lit(markers[1])) | F.contains(text, F.lit(markers[2]))
    form = (F.when((text == "") | marked | (h3 % 100 >= rearranged), PLAIN)
            .when(h4 % 100 < suffix_first, SPM).otherwise(PSM))
    kept = [F.col(f"`{c}`") for c in with_outputs(docs, OUTPUTS).columns if keep_text or c != "text"]
    cut = [F.least(h1 % places, h2 % places).cast("int").alias("first"),
           F.greatest(h1 % places, h2 % places).cast("int").alias("second"), form.alias("form")]
    planned = docs.select(F.struct(F.struct(*kept).alias("columns"), *cut).alias("row"),
                          F.struct(F.col("text"), *cut).alias("plan"))
    schema = f"row {planned.schema['row'].dataType.simpleString()}, output string"
    done = planned.mapInArrow(_rearrange_batches(tuple(markers)), schema)
    is_cut = F.col("row.form") != PLAIN
    return done.select(
        "row.columns.*", "row.form", F.when(is_cut, F.col("row.first")).cast("long").alias("prefix_chars"),
        F.when(is_cut, F.col("row.second") - F.col("row.first")).cast("long").alias("middle_chars"), "output")


def restore(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The original text, from an output and its form."""
    pieces = F.split(output, "|".join(f"\\Q{m}\\E" for m in markers))
    return (F.when(form == PSM, F.concat(pieces[1], pieces[3], pieces[2]))
            .when(form == SPM, F.concat(pieces[2], pieces[3], pieces[1])).otherwise(output))
