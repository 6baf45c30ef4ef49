"""The text and vector jobs on small tables against brute force, odd rows included.

All texts, pages and vectors here are made up for the tests.
"""

import hashlib
import io
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyarrow import fs
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewatch.llm import byte_bpe, main_text, minhash, mixing, quality, sharding, simhash, token_count, token_shards, vector_search
from tablewatch.sources.catalog import shared_scratch_dir

WORDS = "the river runs past old mills where nobody grinds corn any more but people still come to look".split()
FIELDS = "doc_id long, text string, source string, row string, size string, ids string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts():
    rng = random.Random(3)
    prose = [" ".join(rng.choices(WORDS, k=rng.randint(3, 90))) for _ in range(60)]
    return [None, "", " \n\t ", "x", "Ä ß 中文 😀 <|endoftext|> it's", "no" * 9000, "a  b▁ c \n d", prose[0], prose[0], prose[0] + "!", *prose]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, text, None if n % 7 == 0 else f"s{n % 3}", "r", "s", "i") for n, text in enumerate(texts())]
    return spark.createDataFrame(rows, FIELDS).repartition(3)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], FIELDS)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_token_counts(documents, no_documents):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    found = by_id(token_count.count_tokens(documents, tokenizer("piece_bpe_32k.model")))
    for n, text in enumerate(texts()):
        assert found[n].n_tokens == len(model.encode(text or "")) and found[n].n_bytes == len((text or "").encode())
    assert token_count.count_tokens(no_documents, tokenizer("piece_bpe_32k.model")).count() == 0


def test_long_texts_are_cut_safely():
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    text = "one  two three ▁ four\n five " * 50
    assert sum(len(model.encode(part)) for part in token_count.safe_parts(text, 20)) == len(model.encode(text))


def test_byte_bpe_round_trip_and_merges(documents, no_documents):
    found = by_id(byte_bpe.encode_documents(documents, tokenizer("byte_bpe_50k.tiktoken")))
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    for n, text in enumerate(texts()):
        assert found[n].ids == library.encode(text or "", add_special_tokens=False).ids
        assert found[n].decoded == (text or "").encode()
    again = byte_bpe.encode_documents(documents, tokenizer("byte_bpe_50k.tiktoken"))
    assert again.where(byte_bpe.decode(F.col("ids"), tokenizer("byte_bpe_50k.tiktoken")) != F.col("decoded")).isEmpty()
    assert byte_bpe.token_digests(no_documents, tokenizer("byte_bpe_50k.tiktoken")).count() == 0


def test_word_by_word_encoding_equals_the_library():
    library, rng = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choices(["river", "a", "B", "É", "ɏ", "×", "'s", "1", ".", "中", "<|endoftext|>", " ", " ", "  ", "\n", "\t", "\x1c", "\x85"], k=20))
        packed = token_shards.encode_text(text, tokenizer("byte_bpe_50k.json"))
        assert np.frombuffer(packed, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_shards_keep_order_and_keys(spark, documents, no_documents):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    repeated = documents.union(documents.where("doc_id = 7")).union(documents.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    folder = shared_scratch_dir(spark)
    token_shards.write_shards(repeated, folder, tokenizer("byte_bpe_50k.json"))
    rows = sorted(token_shards.read_shards(spark, folder).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in rows] == [None, *sorted([*range(len(texts())), 7])]
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
    for n in (4, 7, 30):
        expected = library.encode(texts()[n], add_special_tokens=False).ids + [0]
        assert token_shards.read_document(spark, folder, n).tolist() == expected
    assert token_shards.read_document(spark, folder, 10**6) is None
    assert token_shards.shard_listing(no_documents, shared_scratch_dir(spark), tokenizer("byte_bpe_50k.json")).count() == 0


def test_reading_shards_looks_every_key_up(spark, documents):
    folder = shared_scratch_dir(spark)
    token_shards.write_shards(documents, folder, tokenizer("byte_bpe_50k.json"))
    name = spark.read.parquet(f"{folder}/manifest").orderBy(F.desc("documents")).first().shard
    store, path = fs.FileSystem.from_uri(f"{folder}/{name}.idx")
    with store.open_input_file(path) as file:
        index = dict(np.load(io.BytesIO(file.read())))
    index["bits"] = np.zeros_like(index["bits"])  # a hash damaged on purpose for this test
    damaged = io.BytesIO()
    np.savez(damaged, **index)
    with store.open_output_stream(path) as file:
        file.write(damaged.getvalue())
    with pytest.raises(Exception, match="does not find"):
        token_shards.read_shards(spark, folder).collect()


def test_mix_meets_targets(documents, no_documents):
    mixed = mixing.mix(documents, ["doc_id", "source", "row"], parts=4).toPandas()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts()]
    assert dict(zip(mixed.doc_id, mixed["size"])) == dict(enumerate(words))
    per_source = mixed.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"), most=("size", "max"))
    assert abs(per_source.target.sum() - 1.5 * sum(words)) < 1e-6 * sum(words)
    assert (per_source.target <= 2 * per_source["size"] + 1e-6).all()
    assert ((per_source.taken - per_source.target).abs() <= per_source.most).all()
    assert mixing.mix(no_documents).count() == 0


def test_shards_are_even_and_keep_copies(documents, no_documents):
    dealt = sharding.shard_documents(documents, shards=4).toPandas()
    assert sorted(dealt.doc_id) == list(range(len(texts())))
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in dealt.groupby("shard").slot)
    loads = dealt.groupby("shard")["size"].sum()
    assert loads.max() - loads.min() <= 2 * dealt["size"].max()
    assert dealt[dealt.doc_id.isin([7, 8, 10])].shard.nunique() == 1
    assert sharding.shard_documents(no_documents, shards=4).count() == 0


def test_pairs_of_copies_meet_on_any_shard(spark):
    rows = [(n, f"copied {n // 2:04}" if n < 600 else f"single {n:04}") for n in range(1000)]
    dealt = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=8).toPandas()
    assert dealt[dealt.doc_id < 600].groupby("text_crc32").shard.nunique().max() == 1
    assert dealt.groupby("shard")["size"].sum().nunique() == 1


def brute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[n : n + 3]) for n in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates(documents, no_documents):
    found = by_id(simhash.near_duplicates(documents))
    prints = [brute_simhash(text) for text in texts()]
    group = list(range(len(prints)))
    for _ in group:
        group = [min(group[m] for m, other in enumerate(prints) if (mine ^ other).bit_count() <= 3) for mine in prints]
    assert [int(found[n].fingerprint, 16) for n in range(len(prints))] == prints
    assert [found[n].component_id for n in range(len(prints))] == group
    assert {row.doc_id for row in simhash.drop_near_duplicates(documents).collect()} == set(group)
    assert simhash.near_duplicates(no_documents).count() == 0


def test_rows_of_one_id_are_judged_by_their_texts(spark):
    mills, rivers, wheels = (" ".join(random.Random(n).choices(WORDS, k=40)) for n in range(3))
    rows = [(1, mills), (2, mills), (2, rivers), (3, rivers), (4, wheels), (4, wheels), (4, mills), (None, mills), (None, mills), (5, None), (5, "")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((row.doc_id or 0, row.text or "") for row in kept)
    assert found == [(0, mills), (0, mills), (1, mills), (2, rivers), (4, wheels), (5, "")]


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 4)
    values = [sum(1 << 9 * bit for bit in range(n)) for n in range(7)] + [n << 40 for n in range(16)]
    frame = spark.createDataFrame([(value,) for value in set(values)], "fingerprint long")
    links = simhash.close_fingerprints(frame, 3).collect()
    reached = {0}
    for _ in values:
        reached |= {end for link in links for end in link if reached & set(link)}
    assert reached == set(values)


def test_every_pair_meets_under_a_mask():
    rng = np.random.default_rng(0)
    for masks in (simhash.covering_masks(3, family) for family in range(simhash.FAMILIES)):
        for _ in range(500):
            change = sum(1 << int(bit) for bit in rng.choice(64, 3, replace=False))
            assert any((mask & change) == 0 for mask in masks)


def test_exact_search(spark):
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in rng.normal(size=8)] for _ in range(60)]
    vectors[7] = vectors[9] = vectors[3]
    odd = [(60, None), (61, [1.0, None]), (62, [float("nan")] * 8), (63, [float("inf")] * 8), (None, vectors[0]), (64, [2.0])]
    frame = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>").repartition(3)
    whole = {row.vec_id: [int(np.floor(256 * x)) for x in row.embedding] for row in frame.where("vec_id < 60 or vec_id = 64").collect()}
    expected = []
    for query in range(0, 60, 5):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], x)), n) for n, x in whole.items() if n != query)[:5]
        expected += [(query, rank, n, -score) for rank, (score, n) in enumerate(scores, 1)]
    found = vector_search.top_matches(frame, (F.col("vec_id") % 5 == 0) & (F.col("vec_id") < 60))
    assert sorted(map(tuple, found.collect())) == expected
    assert vector_search.top_matches(frame.limit(0), F.lit(True)).count() == 0


def test_edited_likeness(documents, no_documents):
    found, all_texts = by_id(minhash.edited_likeness(documents, parts=5)), [text or "" for text in texts()]
    for n, text in enumerate(all_texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + all_texts[(n + 1) % len(all_texts)][:half]
        assert found[n].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[7].fingerprint == found[8].fingerprint and found[7].near_next == 1
    assert found[3].near_next < 0.3
    assert minhash.edited_likeness(no_documents).count() == 0


def test_quality_on_held_out_documents(spark, data_root, no_documents):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    scored = quality.score_documents(documents, labels).join(labels, "doc_id").where("held_out").toPandas()
    good, bad = scored[scored.quality == 1].score, scored[scored.quality == 0].score
    assert np.mean([(good > score).mean() for score in bad]) > 0.95
    assert quality.score_documents(no_documents, labels.limit(0)).count() == 0


def test_main_text_of_unseen_pages(spark):
    page = (
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>'
        '<div class="cookie-banner">We use cookies.</div><article><h1>Old  mills</h1><p>Corn &amp; water,<br>they said, were all it took to live here.</p>'
        '<div class="ad">Buy now!</div><p>Nobody grinds here any more, and yet people come to look at the wheels.</p></article>'
        '<section id="comments"><p>I agree, thanks for this.</p></section><footer>&copy; mills</footer></body></html>'
    )
    rows = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, "")], "page_id long, url string, html string")
    found = {row.page_id: row for row in main_text.extract_pages(rows).collect()}
    expected = "Old mills\n\nCorn & water, they said, were all it took to live here.\n\nNobody grinds here any more, and yet people come to look at the wheels."
    assert found[1].text == expected and found[1].n_chars == len(expected)
    assert found[2].text == found[3].text == ""


def test_main_text_keeps_formulas_and_pages_without_a_body(spark):
    start = "<html><head><title>T</title><noscript><p>Scripts are off.</p></noscript>"
    formula = "<math><semantics><mrow><mi>v</mi><mo>=</mo><mi>s</mi><mo>/</mo><mi>t</mi></mrow><annotation>\\frac st</annotation></semantics></math>"
    text = "<article><h1>Old mills</h1><p>The wheel turns at {} all day long, and yet people come to look.</p></article>"
    pages = [f"{start}</head><body>{text.format(formula)}</body></html>", start + text.format("v=s/t"), f"{start}</head>{text.format('v=s/t')}"]
    rows = spark.createDataFrame([(n, "u", page) for n, page in enumerate(pages)], "page_id long, url string, html string")
    expected = "Old mills\n\nThe wheel turns at v=s/t all day long, and yet people come to look."
    assert [row.text for row in main_text.extract_pages(rows).orderBy("page_id").collect()] == [expected] * 3


def test_labeller_slopes_match_differences():
    rng = np.random.default_rng(0)
    model = main_text.BlockLabeller()
    model.weights = {name: value.astype(float) for name, value in model.weights.items()}
    x, there = main_text._padded([rng.random((n, main_text.INPUT)) for n in (3, 5)])
    labels = (rng.random(x.shape[:2]) > 0.5).astype(float)

    def loss():
        both = np.concatenate([model._read(x, there, way)[0] for way in "fb"], 2)
        chance = 1 / (1 + np.exp(-(both @ model.weights["out"] + model.weights["out_bias"])))
        return -(np.log(np.where(labels > 0, chance, 1 - chance)) * there[..., 0]).sum() / there.sum()

    slopes = model.slopes(x, there, labels)
    for name in ("in_f", "re_b", "bias_f", "out"):
        at = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
        model.weights[name][at] += 1e-2
        above = loss()
        model.weights[name][at] -= 2e-2
        difference = (above - loss()) / 2e-2
        model.weights[name][at] += 1e-2
        assert difference == pytest.approx(slopes[name][at], rel=0.05)
