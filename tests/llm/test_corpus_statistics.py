"""Jobs that learn from the whole corpus, and the chain of jobs, against brute force on small tables.

All texts, pages and labels here are made up for the tests.
"""

import glob
import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewatch.llm import backoff_lm, byte_bpe, lexical_search, main_text, quality, simhash, token_align
from tablewatch.llm.memory import Memory
from tablewatch.llm.page_blocks import page_blocks

WORDS = "the river runs past old mills where nobody grinds corn any more but people still come to look".split()
#: Columns beside doc_id and text have names that the jobs use inside.
FIELDS = "doc_id long, text string, source string, learn string, score string, links string, _text_hash string, stays string, repeat string, document string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    rng = random.Random(5)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(3, 90))) for _ in range(50)]
    odd = [None, "", " \n\t ", "x", "Ä ß 中文 😀 <|endoftext|> it's", "a  b▁ c \n d", "Mills, MILLS. mills! naïve 👩‍🚀.", "corn " * 9000, "no" * 3000]
    return [*odd, prose[0], prose[0], prose[0] + "!", *prose]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, text, f"s{n % 3}", *"abcdefg") for n, text in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[10]], FIELDS).repartition(3)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], FIELDS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_text_probabilities(documents, no_documents, order):
    held_out = F.col("doc_id") % 5 == 0
    # small blocks and buckets, so that n-grams of one text meet those of others in several tasks
    found = backoff_lm.score_texts(documents, held_out, order, block_tokens=300, bucket_tokens=500).collect()
    rows = [(row.doc_id, words(row.text)) for row in documents.collect()]
    counts = Counter(tuple(text[n : n + k]) for doc_id, text in rows if doc_id % 5 for k in range(1, order + 1) for n in range(len(text) - k + 1))
    total, known = sum(n for gram, n in counts.items() if len(gram) == 1), sum(len(gram) == 1 for gram in counts)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.1) / (total + 0.1 * (known + 1))
        met = counts[gram[:-1]]
        lent = 2 * met**0.9 if met else 1
        return (counts[gram] + lent * chance(gram[1:])) / (met + lent)

    wanted = {
        doc_id: (len(text), sum((word,) in counts for word in text), sum(math.log10(chance((word,))) for word in text),
                 sum(math.log10(chance(tuple(text[max(0, n - order + 1) : n + 1]))) for n in range(len(text))))
        for doc_id, text in rows
    }
    assert len(found) == len(rows)
    for row in found:
        assert (row.n_tokens, row.n_known) == wanted[row.doc_id][:2] and row.train_tokens == total and row.held_out == (row.doc_id % 5 == 0)
        assert (row.base_score, row.score) == pytest.approx(wanted[row.doc_id][2:], rel=1e-9)
    assert backoff_lm.score_texts(no_documents, held_out).count() == 0


def test_chances_of_all_words_sum_to_one():
    tokens = np.asarray([1, 2, 1, 3, 0, 2, 2, 0], np.int32)
    first = np.asarray([1, 0, 0, 0, 0, 1, 0, 0], bool)
    grams = backoff_lm.block_grams(tokens, np.arange(4, dtype=np.uint64) * np.uint64(8), first, 2)
    counts = [np.bincount(gram.at[gram.at >= 0], minlength=len(gram.key)).astype(float) for gram in grams]
    model = backoff_lm.BackoffAutomaton(grams, counts, 8, 4)
    unknown = 0.1 / (8 + 0.1 * 5)
    for state in (0, 2, 3):  # no context, and after words 1 and 2
        _, weights = model.step(np.full(4, state), np.arange(4))
        assert sum(10**weights) + unknown * 10 ** model.fail_weight[state] == pytest.approx(1)


def test_n_grams_of_a_block_take_little_memory():
    rng = np.random.default_rng(3)
    size, words = 1 << 19, 1 << 15
    tokens, first = (words * rng.random(size) ** 4).astype(np.int32), np.arange(size) % 500 == 0
    block = {"block": 1, "doc_ids": [*range(0, size, 500)], "learn": [True] * first.sum(), "lengths": np.diff([*np.flatnonzero(first), size]).tolist(),
             "words": backoff_lm.pack(rng.integers(0, 1 << 63, words, np.uint64)), "tokens": backoff_lm.pack(tokens)}
    batch = pa.RecordBatch.from_pylist([block])
    tracemalloc.start()
    try:
        (sent,) = backoff_lm._sent(2, 4)(iter([batch]))
        assert tracemalloc.get_traced_memory()[1] < 80 * size
    finally:
        tracemalloc.stop()
    assert sum(np.sum(backoff_lm.unpack(counts.as_py(), "u4")) for counts in sent.column("counts")) == 2 * size - first.sum()


def test_blocks_are_read_one_at_a_time(documents, workdir, monkeypatch):
    monkeypatch.setattr(backoff_lm, "shared_scratch_dir", lambda spark, prefix: f"{workdir}/{prefix}")
    backoff_lm.score_texts(documents, F.col("doc_id") % 5 == 0, block_tokens=300)
    rows = [pq.read_metadata(file).num_rows for file in glob.glob(f"{workdir}/*/blocks/*.parquet")]
    assert sum(rows) > 3 and max(rows) == 1


def brute_alignment(text, aligner):
    """Both tokenizers on the whole text, cut by the bytes of their tokens."""
    if not text:
        return "", 0, 0, []
    ids, other = aligner.first.encode(f" {text}", add_special_tokens=False).ids, aligner.second.encode(text)
    tokens, other_tokens = [aligner.first_bytes[n] for n in ids], [aligner.second_bytes[n] for n in other]
    if not b"".join(tokens) == b"".join(other_tokens) == f" {text}".encode():
        return "", 0, 0, []
    ends, other_ends = (np.cumsum([len(token) for token in found]).tolist() for found in (tokens, other_tokens))
    groups, links, a, b = [], [], 0, 0
    for end in sorted(set(ends) & set(other_ends)):
        n, m = ends.index(end) + 1, other_ends.index(end) + 1
        groups.append(",".join(map(str, ids[a:n])) + "|" + ",".join(map(str, other[b:m])))
        links.append((ids[n - 1], other[m - 1]))
        a, b = n, m
    return ";".join(groups), len(ids), len(other), links


def test_token_alignment(documents, no_documents):
    files = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    aligner = token_align.Aligner(*files, 1 << 20)
    rows = [(row.doc_id, brute_alignment(row.text, aligner)) for row in documents.collect()]
    counts = Counter(link for _, found in rows for link in found[3])
    best = {}
    for (_, second), count in counts.items():
        best[second] = max(best.get(second, 0), count)
    wanted = Counter(
        (doc_id, n_a, n_b, len(links), len(links), sum(counts[link] == best[link[1]] for link in links), sum(counts[link] for link in links),
         groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc_id, (groups, n_a, n_b, links) in rows
    )
    assert Counter(map(tuple, token_align.align_documents(documents, *files).collect())) == wanted
    assert token_align.align_documents(no_documents, *files).count() == 0
    shown = {row.doc_id: row.tokens for row in documents.select("doc_id", token_align.aligned(F.col("text"), *files).alias("tokens")).collect()}
    assert all((shown[doc_id].groups, shown[doc_id].n_first) == found[:2] for doc_id, found in rows)


def test_links_of_texts_are_saved_packed(documents, workdir, monkeypatch):
    monkeypatch.setattr(token_align, "shared_scratch_dir", lambda spark, prefix: f"{workdir}/{prefix}")
    found = token_align.align_documents(documents, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))
    links = pq.read_table(f"{workdir}/token-align", columns=["links"])
    assert 0 < links.nbytes < 4 * sum(row.n_links for row in found.collect())


def test_new_words_of_many_texts_are_aligned_together(monkeypatch):
    aligner = token_align.Aligner(tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"), 1 << 24)
    monkeypatch.setattr(token_align, "_aligner", lambda *settings: aligner)
    calls, encode = [], aligner.second.encode
    monkeypatch.setattr(aligner.second, "encode", lambda *args, **settings: calls.append(1) or encode(*args, **settings))
    made_up = [f"mill{n} corn{n}, ▁river{n}" if n % 50 == 0 else f"mill{n} corn{n},  river{n}\n" for n in range(200)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(200)), "text": made_up})
    (found,) = token_align._digests("", "", 0)(iter([batch]))
    assert len(calls) < 10
    wanted = [brute_alignment(text, aligner) for text in made_up]
    assert found.column("n_a").to_pylist() == [n_a for _, n_a, _, _ in wanted]
    assert found.column("groups_sha256").to_pylist() == [groups and hashlib.sha256(groups.encode()).hexdigest() for groups, *_ in wanted]


def test_alignment_of_random_signs_with_a_small_memory():
    aligner = token_align.Aligner(tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"), 20_000)
    signs, rng = [*"abc ABC  019.,'!-\n\t", "the", "ing", "'s", "é", "ß", "日", "😀", "👩‍🚀", "　", "\x1c", "<s>", "<0x0A>", "²", "क्", "▁"], random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 25)))
        groups, n_a, n_b, links = aligner.align(text)
        assert (groups, n_a, n_b, [divmod(pair, token_align.PAIR) for pair in np.frombuffer(links, np.int64).tolist()]) == brute_alignment(text, aligner), text


def test_ranked_search(spark, documents, no_documents):
    items = [(1, "River mills, RIVER"), (2, None), (3, "???"), (4, "naïve 中文 x"), (5, "the old corn"), (5, "people look"), (5, "people look"), (6, "unseen")]
    items = spark.createDataFrame(items, "item_id long, text string")
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    rows = [(row.doc_id, Counter(terms(row.text))) for row in documents.collect()]
    n_documents, total = sum(bool(found) for _, found in rows), sum(found.total() for _, found in rows)
    holding = Counter(term for _, found in rows for term in found)
    wanted = []
    for item_id, asked in ((1, "river mills"), (4, "naïve 中文 x"), (5, "the old corn people look")):
        scores = []
        for doc_id, found in rows:
            size = 50 + 50 * found.total() * n_documents // total
            weigh = lambda term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding[term] + 1)))
            scores.append((-sum(weigh(t) * (10**9 * found[t] // (1000 * found[t] + 20 * size)) for t in terms(asked) if t in found), doc_id))
        wanted += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:7], 1) if score < 0]
    for query_bytes in (10, 1 << 20):  # several passes give what one gives
        assert sorted(map(tuple, lexical_search.rank_documents(documents, items, 7, query_bytes).collect())) == sorted(wanted)
    assert lexical_search.rank_documents(no_documents, items).count() == lexical_search.rank_documents(documents, items.where("false")).count() == 0


def test_memory_is_shared_and_bounded():
    memory = Memory(3000)
    coder = byte_bpe.TextCoder(tokenizer("byte_bpe_multi_50k.tiktoken"), remembered=3000)
    tables = [memory.share({}) for _ in range(2)]
    for n in range(100):
        memory.add(100)
        tables[n % 2][n] = n
        assert sum(map(len, tables)) <= 30
    for n in range(200):
        coder.encode(f"word{n} other{n}")
        assert sum(map(len, coder.coder.memory.tables)) <= 15


def shown(html):
    return [block.text for block in page_blocks(html)]


def test_page_parsing_of_unclosed_and_nested_elements():
    assert shown("<svg><text>a</text><p>shown") == ["shown"]
    assert shown("<svg><foreignObject><p>label</p></foreignObject></svg><p>shown") == ["shown"]
    assert shown("<object><object>a</object>fallback</object><p>shown") == ["shown"]
    deep = page_blocks("<nav>" + "<div>" * 500 + "menu</nav><article><p>text")
    assert [block.last for block in deep] == ["<div>", "<p>"] and deep[1].path == page_blocks("<article><p>text")[0].path


def test_deep_page_stays_small():
    blocks = page_blocks("<div>x " * 50_000)
    assert len(blocks) == 50_000 and len(blocks[-1].path) == len(blocks[0].path)
    assert len(main_text.trained_labeller().chances([main_text.block_vectors(blocks)])[0]) == 50_000


def test_near_duplicate_removal_keeps_all_columns(documents, no_documents):
    kept = simhash.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    rows = kept.collect()
    assert all(tuple(row)[3:] == tuple("abcdefg") for row in rows)
    ids = [row.doc_id for row in rows]
    # texts without words are alike, copies go, and so does the repeated row
    assert len(ids) == len(set(ids)) and {0, 9} <= set(ids) and not {1, 2, 10} & set(ids)
    assert simhash.drop_near_duplicates(no_documents).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [(n, " ".join(rng.choices(WORDS, k=60)) + "." if n % 2 else "$$$ CLICK " * rng.randint(5, 60)) for n in range(400)]
    return rows, spark.createDataFrame([(n, n % 2, 0) for n in range(400)], "doc_id long, quality int, toxic int")


def test_good_documents_stay_as_they_are(spark, labelled, no_documents):
    rows, labels = labelled
    documents = spark.createDataFrame([(*row, "s", *"abcdefg") for row in [*rows, (None, None)]], FIELDS)
    kept = quality.keep_good(documents, labels)
    assert kept.columns == documents.columns
    assert {row.doc_id for row in kept.collect()} - {None} == {n for n, _ in rows if n % 2}
    assert quality.keep_good(no_documents, labels).count() == 0


def test_pipeline_on_odd_and_empty_tables(spark, labelled, no_documents, workdir):
    rows, labels = labelled
    odd = [(1000, None), (1001, ""), (1002, rows[1][1]), (None, rows[3][1])]
    documents = spark.createDataFrame([(*row, None if n % 9 == 0 else f"s{n % 2}", *"abcdefg") for n, row in enumerate([*rows, *odd])], FIELDS)
    for name, table in (("some", documents), ("none", no_documents)):
        table.write.parquet(f"{workdir}/{name}/documents.parquet")
        labels.write.parquet(f"{workdir}/{name}/labels.parquet")
    texts = {row.doc_id: row.text for row in documents.collect()}
    found = corpus_pipeline.run(spark, f"{workdir}/some").collect()
    assert found and all(bytes(row.decoded).decode() == (texts[row.doc_id] or "") for row in found)
    assert not {row.doc_id for row in found} & {n for n, _ in rows if n % 2 == 0} and 1002 not in {row.doc_id for row in found}
    assert corpus_pipeline.run(spark, f"{workdir}/none").count() == 0
