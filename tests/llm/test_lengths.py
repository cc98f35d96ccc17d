import os

import tiktoken

from squall.llm.lengths import SPLIT_PATTERN, count_tokens, length_histogram, read_ranks

RANKS = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_counts_whole_texts(spark):
    texts = [None, "", "Hello, world", "Hello, world", "wörter und mehr " * 20_000]
    encoding = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n_tokens for r in count_tokens(docs, RANKS).collect()}
    assert found == {i: len(encoding.encode_ordinary(t or "")) for i, t in enumerate(texts)}


def test_histogram_answers_every_limit(spark):
    lengths = [0, 0, 1, 5, 5, 5, 9, 10, 11, 30, 1000]
    counted = spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long")
    for block in (1024, 4):
        rows = {r.n_tokens: r for r in length_histogram(counted, block=block).collect()}
        assert sorted(rows) == sorted(set(lengths))
        for limit, row in rows.items():
            within = [n for n in lengths if n <= limit]
            assert (row.documents, row.documents_within, row.tokens_within) == (lengths.count(limit), len(within), sum(within))
            assert row.documents_beyond == len(lengths) - len(within)
            assert row.truncated_tokens == sum(min(n, limit) for n in lengths)
            assert row.share_within == len(within) / len(lengths)
    assert length_histogram(counted.limit(0)).count() == 0
