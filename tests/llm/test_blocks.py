import random

import pyarrow as pa
import pytest

from recallyard.llm.blocks import BlockedCorpus
from tests.llm.corpora import LARGE_SCALE_SIZING, make_documents_df, prose


@pytest.mark.parametrize("doc_id", [7, None])
def test_duplicate_or_null_ids_do_not_skew_blocks(spark, doc_id):
    rng = random.Random(17)
    blocks = BlockedCorpus(
        make_documents_df(spark, [(doc_id, prose(rng, 20)) for _ in range(450)]),
        LARGE_SCALE_SIZING,
    )
    sizes = blocks.scan(
        lambda block: pa.table({"size": [len(block.rows)]}), "size bigint"
    )
    sizes = [row.size for row in sizes.collect()]
    assert sum(sizes) == 450 and len(sizes) == blocks.count > 3
    assert max(sizes) < 2 * 450 / blocks.count
