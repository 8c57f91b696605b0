"""Token counts without token ids.

Each distinct pre-token is cut into pieces once; a document's count is the sum, over its
pre-tokens, of how often each occurs times how many pieces it has. The table of piece
counts lives in the task that needs it, so that no document-to-pre-token pair is shuffled:
those pairs would be larger than the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm.pretokens import coder
from docsync.llm.textbatch import chunks, flat_bytes


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: id, n_bytes, n_tokens, and whether it has more than ``limit`` tokens.

    ``tokenizer`` is the JSON definition of a tokenizer. A null text counts as empty, with
    no tokens. Repeated rows stay repeated; other columns are not returned.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = coder(tokenizer)
        for batch in batches:
            for part in chunks(batch):
                n = pieces.counts(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(np.diff(flat_bytes(part.column("text"))[1])),
                     pa.array(n), pa.array(n > limit)],
                    names=["id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(
        count, "id long, n_bytes long, n_tokens long, over_limit boolean"
    ).withColumnRenamed("id", id_col)
