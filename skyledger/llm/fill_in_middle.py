"""Fill-in-the-middle transformation: texts cut in three, the middle moved to the end."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 4096  # bytes of text that one leaf of the tree counts
BATCH_BYTES = 1 << 25  # output texts handed back to Spark at once

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")

RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


def character_starts(data: np.ndarray) -> np.ndarray:
    """True at the first byte of every code point of UTF-8 bytes."""
    return (data & 0xC0) != 0x80


def word_starts(data: np.ndarray) -> np.ndarray:
    """True where a word starts; white space belongs to the word before it, or else to the first."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts = ~space
    starts[1:] &= space[:-1]
    if len(data) and space[0]:
        starts[np.argmax(starts)] = False
        starts[0] = True
    return starts


UNITS = {"character": character_starts, "word": word_starts}


class CutIndex:
    """Fenwick tree over fixed blocks of a text, which finds where a number of units ends.

    Entry i sums the units and the code points of the blocks i - (i & -i) + 1 to i.
    """

    def __init__(self, data: np.ndarray, unit: str = "character"):
        self.units, self.points = UNITS[unit](data), character_starts(data)
        blocks = np.arange(0, len(data), BLOCK)
        before = np.zeros((len(blocks) + 1, 2), np.int64)
        for column, starts in enumerate((self.units, self.points)):
            if len(blocks):
                before[1:, column] = np.cumsum(np.add.reduceat(starts, blocks, dtype=np.int64))
        node = np.arange(len(blocks) + 1)
        self.total, self.tree = before[-1].tolist(), before - before[node - (node & -node)]

    def find(self, count: int) -> tuple[int, int]:
        """Byte offset after the first `count` units, and the code points before it."""
        block, units, points = 0, 0, 0
        step = 1 << (len(self.tree) - 1).bit_length()
        while step := step >> 1:  # from coarse to fine: take a node if its units still fit
            if block + step < len(self.tree) and units + self.tree[block + step, 0] <= count:
                block += step
                units += int(self.tree[block, 0])
                points += int(self.tree[block, 1])
        low = block * BLOCK
        if low >= len(self.units):
            return len(self.units), points
        inside = int(np.flatnonzero(self.units[low:low + BLOCK])[count - units])
        return low + inside, points + int(np.count_nonzero(self.points[low:low + inside]))


def rearrange(text: bytes, draws: list[int], unit: str, fim_percent: int, spm_percent: int) -> tuple:
    """One text's row of RESULT, from its four random draws."""
    index = CutIndex(np.frombuffer(text, np.uint8), unit)
    n = index.total[0]
    if not n or draws[2] % 100 >= fim_percent or any(marker.encode() in text for marker in MARKERS):
        return n, "plain", None, None, text
    (start, before), (end, through) = map(index.find, sorted(d % (n + 1) for d in draws[:2]))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if draws[3] % 100 < spm_percent:
        form, parts = "spm", (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, parts = "psm", (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    output = b"".join(p.encode() if isinstance(p, str) else p for p in parts)
    return n, form, before, through - before, output


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = "character", fim_percent: int = 90,
                   spm_percent: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rearrange texts so that a model learns to fill in the middle from both sides.

    Every text is cut after two random numbers of units (characters or words).
    `form` says how `output` is put together: psm is prefix, suffix, middle; spm
    is suffix, prefix, middle; each part follows its marker.  Texts that are
    empty, hold a marker or fall outside `fim_percent` stay plain, without
    prefix_chars and middle_chars (code points).  `n` counts the text's units.

    The cuts depend on `seed` and the row's id alone.  A NULL text counts as
    empty; rows that share an id, NULL included, share their draws.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), draws.alias("draws"))
    schema = pa.schema([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                        ("middle_chars", pa.int64()), ("output", pa.string())])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, size, done = 0, 0, []
            for i, (text, numbers) in enumerate(zip(batch["text"], batch["draws"])):
                whole = text.as_buffer().to_pybytes() if text.is_valid else b""
                done.append(rearrange(whole, numbers.as_py(), unit, fim_percent, spm_percent))
                size += len(whole)
                if size >= BATCH_BYTES or i == batch.num_rows - 1:
                    columns = [pa.array(c, f.type) for c, f in zip(zip(*done), schema)]
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].slice(first, len(done)), *columns], ["id", *schema.names])
                    first, size, done = i + 1, 0, []

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(transform, f"id {id_type}, {RESULT}").withColumnRenamed("id", id_col)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text, put together from the columns that `fill_in_middle` returns."""
    text = F.col(output)
    first, second = (F.when(F.col(form) == "psm", F.lit(marker)).otherwise(F.lit(other))
                     for marker, other in ((PREFIX, SUFFIX), (SUFFIX, PREFIX)))

    def between(left: Column, right: Column) -> Column:
        return F.split_part(F.split_part(text, left, F.lit(2)), right, F.lit(1))

    one, two = between(first, second), between(second, F.lit(MIDDLE))
    middle = F.split_part(text, F.lit(MIDDLE), F.lit(2))
    return (F.when(F.col(form) == "plain", text)
            .when(F.col(form) == "psm", F.concat(one, middle, two)).otherwise(F.concat(two, middle, one)))
