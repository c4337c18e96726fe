"""Documents rearranged so that a model learns to fill in a missing middle.

A text is cut at two random places between its units (words with the white
space before them) into prefix, middle and suffix.  Marked and reordered, the
middle comes last: prefix, suffix, middle (psm) or suffix, prefix, middle (spm).

To find a cut by its unit number, a Fenwick tree over fixed blocks of the
text's bytes stores how many units end and how many code points start in each
block.  A descent by powers of two finds the block of the cut, and only that block
is looked through for the exact place.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 1024
IS_SPACE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])


@dataclass(frozen=True)
class Markers:
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        # Otherwise a marker could also be found across its own border with the text.
        for a in self:
            for b in self:
                if any(b.startswith(a[i:]) for i in range(1, len(a))) or (a is not b and a in b) or not a:
                    raise ValueError(f"markers {a!r} and {b!r} can overlap")

    def __iter__(self):
        return iter((self.prefix, self.suffix, self.middle))


class UnitIndex:
    """Where the units of a text end, by number, in bytes and code points."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        space = IS_SPACE[data]
        self.ends = ~space
        self.ends[:-1] &= space[1:]
        # White space after the last word is a unit of its own.
        self.ends[-1:] = True
        self.starts = (data & 0xC0) != 0x80
        blocks = np.arange(0, len(data), BLOCK_BYTES)
        sums = np.zeros((len(blocks) + 1, 2), np.int64)
        if len(blocks):
            for column, marks in enumerate((self.ends, self.starts)):
                np.cumsum(np.add.reduceat(marks, blocks, dtype=np.int64), out=sums[1:, column])
        self.units = int(sums[-1, 0])
        # Node i holds the blocks after i without its lowest set bit, up to i.
        nodes = np.arange(len(sums))
        self.tree = sums - sums[nodes & (nodes - 1)]

    def end_of(self, unit: int) -> tuple[int, int]:
        """Bytes and code points up to the end of the `unit`-th unit (0: none)."""
        if unit == 0:
            return 0, 0
        block = points = 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and self.tree[block + step, 0] < unit:
                block += step
                unit -= int(self.tree[block, 0])
                points += int(self.tree[block, 1])
        start = block * BLOCK_BYTES
        end = start + int(np.flatnonzero(self.ends[start:start + BLOCK_BYTES])[unit - 1]) + 1
        return end, points + int(np.count_nonzero(self.starts[start:end]))


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, spm_share: int = 80, markers: Markers = Markers(),
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: doc_id, n (units of the text), form (plain, psm or spm), prefix_chars and
    middle_chars (code points, null if plain), and output.

    `rate` percent of the texts are rearranged, `spm_share` percent of those as
    spm.  The choice and the cuts hang on the seed and the id alone, so a
    repeated run gives the same output.  Empty texts (null too) and texts that
    contain a marker stay plain, so each output can be turned back.  Rows with a null
    id are treated as if their id were an empty text, and repeated rows alike.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))).cast("binary"), 256)
    draw = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.lit(False)
    for marker in markers:
        marked = marked | F.contains("text", F.lit(marker))
    form = (F.when((F.col("text") == "") | marked | (draw[2] % 100 >= rate), "plain")
            .when(draw[3] % 100 < spm_share, "spm").otherwise("psm"))
    drawn = (docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"), digest.alias("digest"))
             .select("doc_id", F.col("text").cast("binary").alias("text"), form.alias("form"), draw[0].alias("a"), draw[1].alias("b")))
    before, after, middle_mark = (m.encode() for m in markers)
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.binary())])

    def arrange(text: bytes, form: str, a: int, b: int) -> tuple:
        index = UnitIndex(text)
        if form == "plain":
            return index.units, form, None, None, text
        first, second = sorted((a % (index.units + 1), b % (index.units + 1)))
        (i, i_chars), (j, j_chars) = index.end_of(first), index.end_of(second)
        prefix, middle, suffix = text[:i], text[i:j], text[j:]
        head = (before, prefix, after, suffix) if form == "psm" else (after, suffix, before, prefix)
        return index.units, form, i_chars, j_chars - i_chars, b"".join((*head, middle_mark, middle))

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [arrange(text.as_py(), *drawn) for text, *drawn in
                    zip(batch["text"], *(batch[c].to_pylist() for c in ("form", "a", "b")))]
            columns = list(zip(*rows)) or [[]] * 5
            arrays = [batch["doc_id"], *(pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:]))]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return (drawn.mapInArrow(rearrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary")
            .withColumn("output", F.col("output").cast("string")))


def restored(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The original text of an output."""
    parts = F.split(output, "|".join(map(re.escape, markers)))
    prefix, suffix = F.when(form == "psm", parts[1]).otherwise(parts[2]), F.when(form == "psm", parts[2]).otherwise(parts[1])
    return F.when(form == "plain", output).otherwise(F.concat(prefix, parts[3], suffix))


def fill_in_middle_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rearrange all documents; give digests of each output and of the text turned back from it."""
    output = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return output.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                         F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
