"""Text operators against brute force, exact round trips and held-out accuracy. All texts are made up."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bandstand.llm import compression_language, merge_dropout, odd_sketch, quality_trees, separator_scan, subword_lattice, token_parquet
from bandstand.llm.common import tokenizer_file
from bandstand.session import WorkFolder

ODD = [None, "", " ", "\n\n", "▁ a  b ", "one", "</s> <|endoftext|> x", "日本語\x00\t é", "ab " * 4000, "x" * 3000]
SCHEMA = "doc_id bigint, text string, lang string, source string, rank int"


def make_docs(spark, texts, **more):
    rows = [(i, t, more.get("lang", "en"), None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None, None, 1) for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[5], rows[5]], SCHEMA)


def table(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet"))


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_tokens_decode_to_the_text(spark, odd, dropout):
    path = tokenizer_file("piece_bpe_32k.model")
    ids = merge_dropout.encode(odd, path, dropout)
    back = {r.doc_id: r.text for r in merge_dropout.decode(ids, path).collect()}
    assert back == dict(enumerate(ODD)) and ids.count() == len(ODD) + 2


def test_dropout_follows_the_seed_and_zero_is_the_models_own():
    import sentencepiece

    path, text = tokenizer_file("piece_bpe_32k.model"), "internationalisation of understandable words\n again " * 3
    own = sentencepiece.SentencePieceProcessor(model_file=path).encode(text)
    encode = lambda dropout, seed: merge_dropout.Encoder(path, dropout, seed, 2).encode([text], [0])[0].tolist()
    assert encode(0, 1) == own
    assert encode(0.4, 1) == encode(0.4, 1) != encode(0.4, 2)


def test_each_occurrence_is_split_anew():
    path, word = tokenizer_file("piece_bpe_32k.model"), "internationalisation"
    encoder = merge_dropout.Encoder(path, 0.3, 1)
    alone = {tuple(encoder.encode([word], [k])[0].tolist()) for k in range(50)}
    inside = encoder.encode([f"{word}\n" * 50], [0])[0].tolist()
    line = inside[-1]
    assert len(alone) > 10 and len({tuple(x.split()) for x in " ".join(map(str, inside)).split(f" {line}")}) > 10
    text, model = "understandable words of some length " * 20, encoder.model
    units = merge_dropout.UNIT.findall(" " + text)
    keys = np.arange(len(units)) * 7919
    encoder.meet(set(units))
    at = np.array([encoder.known[u] for u in units])
    split = model.segment(units, 0.3, keys)
    assert all(s == encoder.plain[i] for s, i, t in zip(split, at, encoder.touched(at, keys)) if not t)


def test_copies_are_split_by_their_place(spark, scratch_dir):
    import corpus_pipeline

    docs = make_docs(spark, ["understandable internationalisation of words"]).withColumn("place", F.lit("kept apart")).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(12))))
    found = []
    for files in (1, 3):
        docs.repartitionByRange(files, "n").write.parquet(f"{scratch_dir}/{files}")
        rows = corpus_pipeline.encode_tokens(spark, spark.read.parquet(f"{scratch_dir}/{files}"), "")
        found.append(sorted(tuple(r.token_ids) for r in rows.collect()))
    assert found[0] == found[1] and len(set(found[0])) > 3


def test_long_units_merge_like_short_ones():
    model = merge_dropout.load_model(tokenizer_file("piece_bpe_32k.model"))
    for word in [" understanding", " thonerestion", "a", " internationally."]:
        parts = model.chars[[ord(c) for c in word]].tolist()
        assert [p for _, p in model.merge_long(parts, 0.3, 7)] == np.frombuffer(model.segment([word], 0.3, [7])[0], np.int32).tolist()


def near_duplicates_by_force(texts, percent):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((label[a], label[b]))
                label = [x if i == y else i for i in label]
    return [(i, len(s), label[i], label[i] == i) for i, s in enumerate(sets)]


def test_near_duplicates(spark):
    rng = random.Random(3)
    texts = [*ODD, "ONE", "one two", "One TWO", None]
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(120)]
        for edits in (0, 0, 1, 2, 3, 5, 8):  # copies at and around the threshold
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(120)] = f"e{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    found = odd_sketch.near_duplicates(make_docs(spark, texts), 80).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == near_duplicates_by_force(texts, 80)


def test_near_duplicates_of_no_documents_and_shared_ids(spark):
    empty = make_docs(spark, ["a"]).where("false")
    assert odd_sketch.near_duplicates(empty).count() == 0 and odd_sketch.keep_one_of_each(empty).count() == 0
    same = spark.createDataFrame([(1, "a b", "", "", 1), (1, "a b", "", "", 1), (2, "A B", "", "", 1), (None, "a b", "", "", 1)], SCHEMA)
    assert sorted((r.doc_id or 0, r.kept) for r in odd_sketch.near_duplicates(same).collect()) == [(0, True), (1, True), (1, True), (2, False)]


def test_repeated_words_by_force():
    rng = random.Random(1)
    for _ in range(200):
        ids = [rng.randrange(3) for _ in range(rng.randrange(60))]
        seen = Counter(tuple(ids[i : i + 5]) for i in range(len(ids) - 4))
        inside = {i + k for i in range(len(ids) - 4) if seen[tuple(ids[i : i + 5])] > 1 for k in range(5)}
        assert quality_trees.repeated_words(np.array(ids, np.int64)) == len(inside)


def test_trees_keep_their_directions_and_learn():
    rng = np.random.default_rng(0)
    x = rng.random((2000, 3))
    good = x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) < 0.7
    trees = quality_trees.fit_trees(x[:1500], good[:1500], [-1, 0, 0])
    assert ((trees.score(x[1500:]) >= 0.5) == good[1500:]).mean() > 0.93
    line = np.repeat(x[:50], 40, 0)
    line[:, 0] = np.tile(np.linspace(0, 1, 40), 50)
    assert (np.diff(trees.score(line).reshape(50, 40)) <= 1e-12).all()


def test_quality_of_labelled_and_odd_documents(spark, odd):
    docs, labels = table(spark, "documents"), table(spark, "labels")
    trees = quality_trees.learn(docs, labels)
    judged = quality_trees.assess(docs, trees).join(labels.where("quality = 1"), "doc_id")
    assert judged.where("not base_failed and not kept").count() <= 0.05 * judged.count()
    rows = {r.doc_id: r for r in quality_trees.assess(odd, trees).collect()}
    assert rows[0].n_words == 0 and rows[0].base_failed and not rows[0].kept
    assert (rows[8].n_words, rows[8].word_chars, rows[8].n_repeat_words, rows[6].n_symbols) == (4000, 8000, 4000, 6)
    assert quality_trees.learn(docs, labels.where("false")) is None
    assert quality_trees.keep_good(odd, None).columns == odd.columns


def test_language_of_held_out_and_odd_documents(spark, odd):
    docs = table(spark, "documents")
    known = compression_language.learn_dictionaries(docs.where("doc_id % 4 > 0"))
    found = compression_language.identify(docs, known).join(docs.where("doc_id % 4 = 0 and length(text) > 100"), "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.9 * found.count()
    rows = {r.doc_id: r for r in compression_language.identify(odd, known).collect()}
    assert [rows[i].lang_pred for i in range(4)] == ["und"] * 4 and not rows[0].accepted
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert {r.lang_pred for r in compression_language.identify(odd, {}).collect()} == {"und"}


def test_dictionaries_hold_each_text_once_and_more_than_headers(spark):
    name = lambda i: "".join(chr(97 + int(d)) for d in str(1000 + i))
    texts = ["header " * 50 + f"{name(i)} " * 200 for i in range(60)]
    docs = make_docs(spark, texts + texts[:20] * 50)
    found = compression_language.learn_dictionaries(docs, per_language=60)["en"].decode()
    assert sum(name(i) in found for i in range(60)) > 40


def test_the_sample_is_the_same_however_it_is_found(spark):
    rows = [(i, f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)} " * 9, "en" if i % 50 else "de", "", 1) for i in range(676)]
    docs = spark.createDataFrame([*rows, *rows[:3] * 99], SCHEMA)
    found = compression_language.learn_dictionaries(docs, per_language=30)
    first = docs.select("lang", "text", F.xxhash64("text").alias("h")).distinct().orderBy("h").collect()
    for lang in ("en", "de"):
        texts = [compression_language.letters(r.text) for r in first if r.lang == lang][:30]
        assert found[lang] == b" ".join(texts)


def spelled_by_force(lattice, word, language=0):
    """Probability of a word's pieces, summed over its segmentations one by one."""

    def weight(text):
        hashes, points = np.zeros((1, 1), np.uint64), np.array([[ord(c) for c in text]])
        for k in range(points.shape[1]):
            hashes = subword_lattice.extend(hashes, points[:, k : k + 1])
        at = int(lattice.vocabulary.lookup.find(hashes)[0, 0])
        return 0.0 if at == lattice.unknown and len(text) > 1 else math.exp(lattice.scores[language, at])

    def by_force(text):
        return sum(weight(text[:k]) * by_force(text[k:]) for k in range(1, len(text) + 1)) if text else 1.0

    return by_force(" " + word)


def test_lattice_adds_up_all_segmentations():
    words = subword_lattice.load_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    lattice = subword_lattice.Lattice(words, words.scores[None])
    found, arcs = ["the", "thtionea", "éa", "x͸y"], [0.1, 0, 1e-9, 0]
    with np.errstate(divide="ignore"):
        got = lattice.log_probabilities([w.encode() for w in found], np.log([0.25]), np.log([arcs]))[0]
    assert got == pytest.approx([math.log(0.25 * spelled_by_force(lattice, w) + arc) for w, arc in zip(found, arcs)])


def test_score_is_the_probability_of_all_segmentations(spark):
    texts = ["a b a", "on a hat", "a hat on", "éa a", "", None, "hat " * 30]
    docs = make_docs(spark, texts).withColumn("lang", F.when(F.col("doc_id") < 3, "x").otherwise("y"))
    learned, counts = {"x": texts[:3], "y": texts[3:]}, {}
    for lang, own in learned.items():
        counts[lang] = Counter(w for t in own for w in (t or "").split())
    for share in (1e-9, 1.0):  # words held by every task, or joined
        with WorkFolder(spark, "test") as work:
            model, totals = subword_lattice.learn(docs, tokenizer_file("piece_bpe_32k.model"), work, frequent_share=share)
            new = make_docs(spark, [*texts, "hat xon a a"])
            rows = subword_lattice.score(new, model, totals, work).orderBy("doc_id").collect()
        lattice = subword_lattice.Lattice(subword_lattice.load_vocabulary(model.vocabulary_path), model.pieces)
        for r, text in zip(rows, [*texts, "hat xon a a"], strict=True):
            total = 0
            for k, (lang, own) in enumerate(learned.items()):
                n = counts[lang].total() + len(own)
                spelled = sum(min(c, 0.75) for c in counts[lang].values()) / n
                p = (len(own) + 0.5) / (len(texts) + 1) * (len(own) + 0.5) / (n + 0.5)
                for w in (text or "").split():
                    p *= max(counts[lang][w] - 0.75, 0) / n + spelled * spelled_by_force(lattice, w, k)
                total += p
            assert r.score == pytest.approx(math.log10(total))


def test_likelihood_against_token_counts(spark, odd):
    docs = table(spark, "documents").select(*odd.columns[:4], F.lit(1).alias("rank")).union(odd.withColumn("doc_id", -F.col("doc_id") - 1))
    with WorkFolder(spark, "test") as work:
        model, totals = subword_lattice.learn(docs.where("doc_id % 3 != 0"), tokenizer_file("piece_bpe_32k.model"), work)
        rows = subword_lattice.score(docs, model, totals, work).collect()
    texts = [(r.doc_id, (r.text or "").encode().lower().split() + [None]) for r in docs.collect()]
    counts = Counter(w for i, t in texts if math.fmod(i, 3) for w in t)
    total, known = sum(counts.values()), dict(texts)
    assert len(rows) == len(texts)
    for r in rows:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in known[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(known[r.doc_id]), sum(counts[w] > 0 for w in known[r.doc_id]))
        assert r.train_tokens == total and r.base_score == pytest.approx(base) and -math.inf < r.score < 0


def test_every_learned_count_enters_the_score(spark):
    docs, found = table(spark, "documents").limit(300).cache(), []
    for share in (1e-9, 0.01):  # nearly all words held by every task, or nearly none
        with WorkFolder(spark, "test") as work:
            model, totals = subword_lattice.learn(docs, tokenizer_file("piece_bpe_32k.model"), work, frequent_share=share)
            found.append({r.doc_id: r.score for r in subword_lattice.score(docs, model, totals, work).collect()})
    assert found[0] == pytest.approx(found[1])


def test_stored_tokens(spark, odd, scratch_dir):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    marked = "Some WORDS. <|ENDOFTEXT|> <|EndOfText|>, a<|STARTOFTEXT|>B <|endoftext|>"  # made up
    odd = odd.union(make_docs(spark, [marked]).withColumn("doc_id", F.lit(len(ODD)).cast("bigint")))
    token_parquet.write_tokens(odd, f"{scratch_dir}/t", path, end_id=1)
    rows = token_parquet.checksums(token_parquet.with_starts(spark.read.parquet(f"{scratch_dir}/t"))).orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for r, (i, text) in zip(rows, sorted([*enumerate([*ODD, marked]), (5, "one"), (5, "one")], key=lambda x: x[0]), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert tuple(r) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_a_word_is_encoded_once_whatever_mark_follows():
    encoder = token_parquet.ChunkEncoder(tokenizer_file("word_bpe_49k.json"), end_id=1)
    encoder.encode(["Stone, stone. stone", "stone! l'été. (stone)"])
    assert [c for c in encoder.known if "stone" in c] == ["stone", "(stone)"]


def test_separators_across_blocks(spark, scratch_dir):
    rng, want = random.Random(5), []
    os.makedirs(f"{scratch_dir}/flat")
    for n in range(3):
        sizes = [rng.choice([0, 1, 3, 40, 500]) for _ in range(60)]
        ids = [i for s in sizes for i in [7] * s + [2]] + [7] * n  # n ids without an end
        np.array(ids, "<u2").tofile(f"{scratch_dir}/flat/{n}")
        starts = np.cumsum([0, *[s + 1 for s in sizes]])
        want += [(n, int(a), s) for a, s in zip(starts, sizes + [n] * (n > 0))]
    open(f"{scratch_dir}/flat/empty", "w").close()
    for block in (16, 94, 1 << 20):
        found = separator_scan.document_lengths(spark, f"{scratch_dir}/flat", 2, block_bytes=block).collect()
        assert sorted((int(r.file[-1]), r.start, r.n_tokens) for r in found) == want
