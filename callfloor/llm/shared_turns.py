"""Turn content for a prefix trie, deduplicated across conversations that share a prefix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfloor.functions.text import null_to_empty
from callfloor.llm.prefix_trie import NODE, PrefixTrie
from callfloor.operators.core.ordering import add_row_index


def shared_turns(trie: PrefixTrie, turns_df: DataFrame) -> DataFrame:
    """Return the trie's nodes with the ``role`` and ``text`` of their last turn; both are null for the root.

    ``turns_df`` must be the turns the trie was built from. A node is keyed by its lowest conversation ID, so its text
    is that conversation's turn at the node's depth. To reconstruct any conversation from the result, start at
    its terminal node in ``trie.endings`` and follow ``parent_conv_id`` up to the root.

    Turns are indexed using range partitioning, so a very long conversation is spread across tasks. Null roles and
    texts become empty strings, and long texts are not truncated. Ties, duplicate rows and null IDs are handled as
    in the trie. Other columns are ignored. An empty trie produces no rows.
    """
    content_cols = [
        null_to_empty(F.col(name).cast("string")).alias(name)
        for name in ("role", "text")
    ]
    valid_df = turns_df.select(
        F.col("conv_id").cast("long"), "turn", *content_cols
    ).filter("conv_id IS NOT NULL")
    indexed_df = add_row_index(
        valid_df, ["conv_id"], ["turn", "role", "text"], "earlier"
    )
    return trie.nodes.join(
        indexed_df.selectExpr("conv_id", "earlier + 1 AS depth", "role", "text"),
        NODE,
        "left",
    )
