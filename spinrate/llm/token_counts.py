"""Token counts by a whole-token shortcut.

Most words of a text are tokens of their own. Which strings of the vocabulary
encode alone as one token is proved once, by encoding each; pre-tokens among
them count 1 without being merged, and only the rest goes through the
tokenizer's merges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinrate.llm.tables import corpus_table
from spinrate.llm.tokens import loaded, tokenizer_json
from spinrate.llm.words import LONG_WORD, portions

TOKENIZER = "word_bpe_49k.json"


@lru_cache(maxsize=4)
def whole_tokens(definition: str) -> frozenset[str]:
    """Pre-tokens, as the tokenizer's model gets them, that are proved to become exactly one token."""
    tokenizer = loaded(definition)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    added = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    words = {word[: len(word) - len(suffix)] for word in tokenizer.get_vocab(with_added_tokens=False) if word.endswith(suffix)}
    return frozenset(word for word in words - added if word and len(tokenizer.model.tokenize(word)) == 1)


class PieceCounts(dict):
    """Token counts of pieces of text between spaces. To bound memory, it keeps no long ones and forgets all when it holds ``limit``."""

    def __init__(self, definition: str, whole: frozenset[str], limit: int = 400_000):
        super().__init__()
        self.tokenizer, self.whole, self.limit = loaded(definition), whole, limit
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> int:
        if any(special in piece for special in self.added):
            count = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        else:
            tokenizer, count = self.tokenizer, 0
            for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(piece)):
                count += 1 if word in self.whole else len(tokenizer.model.tokenize(word))
        if len(piece) <= LONG_WORD:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = count
        return count


def _counter(definition: str, whole):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PieceCounts(definition, whole.value)
        for batch in portions(batches):
            texts = batch.column("text").to_pylist()
            tokens = [sum(map(counts.__getitem__, text.split(" "))) for text in texts]
            sizes = pc.binary_length(batch.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return count


def token_counts(docs: DataFrame, definition: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every text, for a tokenizer that drops white space between words.

    The counts are those of the tokenizers library without added special
    tokens; special strings inside a text count as it does by default.
    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text counts as empty, with 0 tokens; null and repeated doc_ids are counted
    row by row; an empty table gives an empty result.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(definition))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(_counter(definition, whole), "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context of 2,048 tokens."""
    counts = token_counts(corpus_table(spark, tables_dir, "documents"), tokenizer_json(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
