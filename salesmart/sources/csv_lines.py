"""Assemble CSV lines into records without letting a malformed record corrupt the others.

Spark's multiline reader consumes all input after an unclosed quote. Here, a quoted field may span
lines only if the following lines complete the record. Otherwise, the first line is emitted as its
own record, to be rejected downstream, and parsing resumes at the next line.
"""

from __future__ import annotations

import re
import sys
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lookahead limit: a quote still open after this many characters is treated as unterminated.
MAX_RECORD_CHARS = 16 << 20

RECORD_DDL = (
    "file_name string, block_start bigint, record_no bigint, record_text string"
)

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'

_OPENS_QUOTED_FIELD = re.compile(rf'(?:{FIELD},)*+"{_QUOTED_TEXT}')
_CONTINUES_QUOTED_FIELD = re.compile(
    rf'{_QUOTED_TEXT}(?:",(?:{FIELD},)*+"{_QUOTED_TEXT})?'
)
_CLOSES_QUOTED_FIELD = re.compile(rf'{_QUOTED_TEXT}"(?:,{FIELD})*+\r?')


def join_multiline_records(lines: Iterable[str]) -> Iterator[str]:
    """Yield the CSV records in ``lines`` without trailing line endings. No line is dropped."""
    line_iter, pushback = iter(lines), deque[str]()

    def read_line() -> str | None:
        return pushback.popleft() if pushback else next(line_iter, None)

    def read_continuation_lines() -> list[str]:
        lookahead, char_count = [], 0
        while char_count <= MAX_RECORD_CHARS and (line := read_line()) is not None:
            lookahead.append(line)
            char_count += len(line) + 1
            if _CLOSES_QUOTED_FIELD.fullmatch(line):
                return lookahead
            if not _CONTINUES_QUOTED_FIELD.fullmatch(line):
                break
        pushback.extendleft(reversed(lookahead))
        return []

    while (record := read_line()) is not None:
        if record.count('"') % 2 and _OPENS_QUOTED_FIELD.fullmatch(record):
            record = "\n".join([record, *read_continuation_lines()])
        yield record.removesuffix("\r")


def records_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert ordered ``(file_name, block_start, line)`` rows into ``RECORD_DDL`` rows.

    The first line of each file is its header and is skipped.
    """
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for (file_name, block_start), block in groupby(rows, itemgetter(0, 1)):
        lines = islice(map(itemgetter(2), block), block_start == 0, None)
        for chunk in batched(enumerate(join_multiline_records(lines)), 4096):
            record_numbers, texts = map(list, zip(*chunk, strict=True))
            source_arrays = pa.repeat(file_name, len(chunk)), pa.repeat(
                block_start, len(chunk)
            )
            names = ["file_name", "block_start", "record_no", "record_text"]
            yield pa.record_batch(
                [*source_arrays, pa.array(record_numbers), pa.array(texts)], names
            )
