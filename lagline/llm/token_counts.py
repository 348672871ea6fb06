"""Count tokens without materialising them in Spark."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lagline.llm.batches import map_texts
from lagline.llm.tokenizer import broadcast_tokenizer


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    folder: str | None = None,
    batch_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes` (UTF-8) and `n_tokens`, as counted by the `tokenizer` file's library.

    No BOS or EOS token is added; special token strings in a text follow the library's default
    handling. Texts are processed in batches of `batch_bytes` and split at safe boundaries, and only
    the counts are returned from Python. No shuffle is needed. A null or empty text has 0 bytes and
    0 tokens. Every input row produces an output row, including duplicates and rows with a null id.
    """
    get_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer, folder)

    def count_batch(texts: pa.Array) -> tuple:
        return pc.binary_length(texts), get_tokenizer().count(texts)

    return map_texts(
        docs,
        lambda: count_batch,
        "n_bytes bigint, n_tokens bigint",
        batch_bytes=batch_bytes,
    )
