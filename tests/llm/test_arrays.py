from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hyeto.llm.arrays import stable_argsort, iter_partial_counts
from hyeto.llm.shards import receive_records, gather_replies, send_records
from hyeto.llm.texts import word_hashes

KEYS = st.lists(st.integers(0, 5) | st.integers(0, 2**64 - 1), max_size=80)


@settings(deadline=None)
@given(KEYS)
def test_stable_argsort_matches_numpy(keys):
    keys = np.array(keys, np.uint64)
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


@settings(deadline=None)
@given(st.lists(KEYS, max_size=6))
def test_partial_counts_sum_to_totals(batches):
    total = Counter()
    for keys, counts in iter_partial_counts(
        (np.array(batch, np.uint64) for batch in batches), capacity=8
    ):
        total.update(dict(zip(keys.tolist(), counts.tolist())))
    assert total == Counter(key for batch in batches for key in batch)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAé\0 \n\xa0", max_size=40), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = [(text or "").encode().lower().split() for text in texts]
    hashes = word_hashes(pa.array(texts, pa.string()))
    assert hashes.lengths.tolist() == [len(row) for row in words]
    pairs = set(zip((word for row in words for word in row), hashes.values.tolist()))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values.tolist()))


def test_gather_replies_restores_request_order():
    keys = np.random.default_rng(0).integers(2**63, size=500, dtype=np.uint64)
    requests = send_records(keys, keys % 7, sender=3)
    replies = []
    for bucket in reversed(range(7)):
        received, senders = receive_records(requests.slice(bucket, 1), np.uint64)
        replies.append(send_records(received + 1, senders, bucket))
    assert (
        gather_replies(pa.concat_tables(replies), np.uint64, keys % 7) == keys + 1
    ).all()
