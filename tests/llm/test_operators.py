"""Each operator on small rows made up for the test, against a brute-force version or a known answer."""

import itertools
import os
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.llm import language_model, page_language, quality_classifier, toxicity
from accesslens.llm import near_duplicates as near
from accesslens.llm.bpe import Decoder, Encoder, decode_ids, encode_texts, read_tokenizer
from accesslens.llm.decontaminate import is_contaminated, mark_contamination
from accesslens.llm.near_duplicates import _across_components, near_duplicates, one_of_each_group
from accesslens.llm.queries import word_tokenizer
from accesslens.llm.repetition import apply_quality_rules
from accesslens.llm.sharding import shard_documents
from accesslens.llm.token_lengths import length_sums

SCHEMA = "doc_id long, text string, lang string, source string, score double, items string"


def words(seed, n):
    random = np.random.default_rng(seed)
    return ["".join(random.choice(list("abdegiklmnorstuz"), random.integers(2, 8))) for _ in range(n)]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 0.5, "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, repeated rows and ids, copies, near copies of copies, and a long text."""
    base = words(1, 200)
    near = [" ".join(base[:k] + [f"new{k}"] + base[k + 1 :]) for k in range(0, 200, 9)]
    texts = [(1, None), (2, ""), (3, " \n "), (None, "Alone"), (5, " ".join(base)), (5, " ".join(base)), (6, " ".join(base).upper())]
    texts += [(10 + i, t) for i, t in enumerate(near)] + [(5, "another text of this id"), (60, " ".join(words(2, 30000))), (61, "alone")]
    return docs(spark, texts)


def shingles(text, width):
    w = (text or "").encode().lower().split()
    return frozenset(tuple(w[i : i + width]) for i in range(max(len(w) - width, 0) + 1)) if w else frozenset()


def test_near_duplicates_equal_brute_force(odd):
    rows = [(r.doc_id, shingles(r.text, 2)) for r in odd.collect()]
    group = list(range(len(rows)))
    for i, j in itertools.combinations(range(len(rows)), 2):
        a, b = rows[i][1], rows[j][1]
        if a and b and 100 * len(a & b) >= 80 * len(a | b):
            group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((k for (k, _), h in zip(rows, group) if h == g and k is not None), default=None) for g in group}
    expected = sorted((str(k), len(s), str(least[g])) for (k, s), g in zip(rows, group))
    found = near_duplicates(odd, width=2).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found) == expected


def test_shortened_copies_without_a_near_leader_are_linked(spark):
    """Short texts that each hold a part of both lead all lists in which a text meets its shortened copy."""
    texts = []
    for pair in range(100):
        n = 100 + pair % 13 * 5
        word = [f"w{pair}x{i}" for i in range(n)]
        kept = word[: n * 4 // 5]
        frame = [f"f{pair}x{i}" for i in range(34)]
        texts += [(pair * 20, " ".join(word)), (pair * 20 + 1, " ".join(kept))]
        parts = [kept[i : i + 30] for i in (*range(0, len(kept) - 30, 15), len(kept) - 30)]
        texts += [(pair * 20 + 2 + k, " ".join(part + frame)) for k, part in enumerate(parts)]
    found = {r.doc_id: r.component_id for r in near_duplicates(docs(spark, texts), width=1).collect()}
    assert [pair for pair in range(100) if found[pair * 20 + 1] != pair * 20] == []


def test_members_that_are_alike_meet_through_few_pairs(spark):
    """All 300 sketches share 52 of 64 values, and none is near the leader of their list."""
    sketches = [(i, [v << 32 for v in (*range(1, 53), *range(100 + 12 * i, 112 + 12 * i))]) for i in range(300)]
    nodes = spark.createDataFrame(sketches, "node long, sketch array<long>")
    lists = nodes.select(F.lit(7).cast("long").alias("value"), "node", F.lit(64).cast("long").alias("n"), F.lit(999).cast("long").alias("leader"))
    led = spark.createDataFrame([], "a long, b long, apart array<long>")
    groups = spark.createDataFrame([], "node long, component long")
    pairs = {(r.a, r.b) for r in _across_components(lists, led, groups, nodes, 80).collect()}
    assert len(pairs) < 600
    met = {i: {b for a, b in pairs if a == i} | {i} for i in range(300)}
    assert all(met[i] & met[j] for i, j in itertools.combinations(range(300), 2))


def test_lists_with_the_same_members_are_compared_once(spark, monkeypatch):
    """Copies that differ in one word share dozens of values, all in lists with the same members."""
    given = []
    monkeypatch.setattr(near, "_across_components", lambda lists, *rest: given.append(lists) or _across_components(lists, *rest))
    texts = [(10 * k + i, " ".join([*words(k, 150), f"own{i}"])) for k in range(12) for i in range(1 + k % 4)]
    found = {r.doc_id: r.component_id for r in near_duplicates(docs(spark, texts), width=2).collect()}
    assert found == {i: i // 10 * 10 for i, _ in texts}
    members = {}
    for r in given[0].collect():
        members.setdefault(r.value, {r.leader}).add(r.node)
    assert len(members) >= 9 and len({frozenset(m) for m in members.values()}) == len(members)


def test_one_row_of_each_group_stays(odd):
    kept = one_of_each_group(odd)
    assert kept.columns == odd.columns
    ids = sorted(r.doc_id for r in kept.where("doc_id is not null").collect())
    assert ids == [1, 2, 3, 5, 5, 60, 61] and kept.where("doc_id is null").isEmpty()


def test_contamination_equals_brute_force(spark, odd):
    base = words(1, 200)
    items = [(1, " ".join(base[20:60])), (2, "ALONE"), (3, None), (4, "?!"), (5, " ".join(words(7, 20))), (1, " ".join(base[20:60]))]
    pattern = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for k, text in items:
        w = pattern.findall((text or "").encode().lower())
        for i in range(max(len(w) - 13, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(k)
    found = mark_contamination(odd, spark.createDataFrame(items, "item_id long, text string")).withColumn("bad", is_contaminated())
    for r in found.collect():
        w, hit, ids = pattern.findall((r.text or "").encode().lower()), set(), set()
        for (window, k), i in itertools.product(windows.items(), range(len(w))) if len(w) < 1000 else ():
            if tuple(w[i : i + len(window)]) == window:
                hit, ids = hit | set(range(i, i + len(window))), ids | k
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(ids))
        assert r.bad == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_repetition_rules(spark):
    base = words(3, 60)
    texts = [(1, " ".join(base)), (2, " ".join(base * 3)), (3, "a b c\na b c\n\n\n#$ d"), (4, None), (5, " ".join(base + words(4, 200) + base[:12]))]
    found = {r.doc_id: r for r in apply_quality_rules(docs(spark, texts)).collect()}
    assert [found[k].kept for k in range(1, 6)] == [True, False, False, False, True]
    assert (found[2].longest_repeat, found[2].n_copied_words, found[5].longest_repeat) == (120, 180, 12)
    assert (found[3].n_dup_lines, found[3].n_repeat_words, found[3].n_symbols, found[3].word_chars) == (1, 6, 2, 9)


def test_shards_are_even_and_slots_gapless(spark):
    sizes = np.random.default_rng(0).integers(1, 200, 3000)
    rows = [(i, None if i % 500 == 0 else "é" * int(n)) for i, n in enumerate(sizes)] + [(9000, "copy" * 30)] * 600
    found = shard_documents(docs(spark, rows), 7).toPandas()
    totals = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and len(totals) == 7 and totals.max() < 1.02 * totals.min() + 400
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_encoding_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    spec, library = read_tokenizer(word_tokenizer()), Tokenizer.from_file(word_tokenizer())
    encoder, decoder = Encoder(spec), Decoder(spec)
    texts = ["", " ", "It's ΟΔΟΣ, ﬁne\x1c!", "a<|endoftext|>b <|end", "é é İ 中文 😀", "in" * 3000, "ah!" * 50, "$#" * 2000, "".join(words(5, 2000))]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), np.int32).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert decoder.decode(ids) == library.decode(ids, skip_special_tokens=False)
    assert "".join(decoder.stream(iter(library.encode("Né à 中").ids))) == "né à 中 "


def test_encoded_rows_keep_their_columns(odd):
    found = encode_texts(odd, word_tokenizer())
    assert found.columns == ["doc_id", "lang", "source", "score", "items", "ids"] and found.count() == odd.count()
    assert found.where("doc_id = 1").first().ids == []


def test_length_sums_answer_every_limit(spark):
    lengths = [0, 3, 3, 5, 9000, 9001]
    rows = [(n, lengths.count(n)) for n in set(lengths)]
    for r in length_sums(spark.createDataFrame(rows, "length long, documents long")).collect():
        assert r.kept_tokens == sum(min(n, r.length) for n in lengths)
        assert (r.longer, r.tokens) == (sum(n > r.length for n in lengths), sum(n for n in lengths if n <= r.length))


def test_language_model_counts_and_prefers_its_language(spark):
    known, other = words(8, 40), ["".join(reversed(w)) + "xqj" for w in words(9, 40)]
    texts = [(i, " ".join(known[i % 20 : i % 20 + 20])) for i in range(200)] + [(1000, " ".join(known[:20])), (1001, " ".join(other[:20])), (1002, None)]
    found = {r.doc_id: r for r in language_model.score_texts(docs(spark, texts), F.col("doc_id") >= 1000).collect()}
    assert (found[1000].n_tokens, found[1000].n_known, found[1002].n_tokens, found[1001].n_known) == (21, 21, 1, 1)
    assert found[1000].train_tokens == 200 * 21 and found[1000].score > found[1001].score + 20


def test_words_after_a_frequent_pair_add_up_to_one_at_most(spark):
    n = np.arange(1, 5000)
    rounded = language_model.COUNTS[np.searchsorted(language_model.COUNTS, n, "right") - 1]
    assert (language_model.most(rounded) >= n).all() and (language_model.most(np.arange(5.0)) == np.arange(5)).all()
    # 1,000 times the same two words, each time before another third one.
    texts = [(i, f"one two w{i}") for i in range(1000)]
    scored = language_model.score_texts(docs(spark, texts + [(2000 + i, t) for i, t in texts]), F.col("doc_id") >= 2000)
    assert 0 < scored.where("held_out").agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0] <= 1


def test_language_model_judges_words_by_those_before_them(spark):
    known = words(8, 40)
    texts = [(i, " ".join(known)) for i in range(50)] + [(1000, " ".join(known)), (1001, " ".join(known[::-1]))]
    turned = known[20:] + known[:20]
    found = {r.doc_id: r for r in language_model.score_texts(docs(spark, texts + [(1002, " ".join(turned))]), F.col("doc_id") >= 1000).collect()}
    assert found[1000].base_score == pytest.approx(found[1001].base_score)
    assert found[1000].score > found[1002].score > found[1001].score + 20


def test_count_filter_grows_with_its_entries(spark):
    """300,000 hashes with high counts are 46 million entries; other hashes must still be unknown."""
    hashes, count = np.random.default_rng(0).integers(0, 1 << 64, 600_000, np.uint64), 1 << 40
    row = language_model._to_pieces(0, hashes, np.repeat([count, 0], 300_000), 64)
    sent = spark.createDataFrame(row.to_pandas(), language_model._SENT).repartition(8)
    found = language_model._answers(sent).collect()
    counts = language_model._counts(hashes, [r.piece for r in found], [bytes(r.levels) for r in found])
    assert (counts[:300_000] >= count).all() and (counts[300_000:] > 0).mean() < 0.01


def test_hashes_of_a_block_are_sorted_in_little_memory():
    hashes = np.random.default_rng(0).integers(0, 1 << 64, 1_000_000, np.uint64)
    tracemalloc.start()
    language_model._to_pieces(0, hashes, np.ones(len(hashes), bool), 64)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 4 * hashes.nbytes


def labelled(spark, texts):
    return docs(spark, [(i, t) for i, (t, _) in enumerate(texts)]), spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts)], "doc_id long, y int")


def test_quality_classifier_on_held_out_rows(spark):
    make = lambda i: (" ".join(words(i, 40)), 1) if i % 2 else (" ".join(w + "***" for w in words(i, 40)), 0)
    table, labels = labelled(spark, [make(i) for i in range(200)] + [("", None), (None, 1)])
    model = quality_classifier.train(table, labels.where("doc_id < 100"), "y", batch=4)
    found = quality_classifier.score_texts(table, model).where("doc_id >= 100 and doc_id < 200").join(labels, "doc_id").collect()
    assert np.mean([(r["score"] > 0.5) == r.y for r in found]) > 0.95


def test_toxicity_learns_word_beginnings(spark):
    """"grobian" stands for an insult with changing endings; all texts are made up."""
    make = lambda i: (" ".join(words(i, 30)) + (f" you grobian{words(i, 1)[0]}. " if i % 4 == 0 else ""), int(i % 4 == 0))
    table, labels = labelled(spark, [make(i) for i in range(300)] + [(None, 0)])
    grammar = toxicity.train(table, labels.where("doc_id < 200"), "y")
    found = toxicity.score_texts(table, grammar).join(labels, "doc_id").where("doc_id >= 200").collect()
    assert np.mean([(r["score"] >= 0.3) == r.y for r in found]) > 0.97


def test_toxicity_learns_from_short_messages(spark):
    """"grobian" stands for an insult; all messages are made up and have fewer words than a shingle."""
    make = lambda i: (" ".join(words(i, 3)) + (" grobian" if i % 4 == 0 else ""), int(i % 4 == 0))
    table, labels = labelled(spark, [make(i) for i in range(300)])
    grammar = toxicity.train(table, labels.where("doc_id < 200"), "y")
    found = toxicity.score_texts(table, grammar).join(labels, "doc_id").where("doc_id >= 200").collect()
    assert np.mean([(r["score"] >= 0.3) == r.y for r in found]) > 0.97


def test_clause_scores_depend_on_negation_report_and_target():
    T = toxicity
    plain = T.clause_score([T.INSULT], [2.0])
    assert T.clause_score([T.NEGATION, T.INSULT], [0, 2.0]) < plain < T.clause_score([T.TARGET, T.INSULT], [0, 2.0])
    assert T.clause_score([T.REPORT, T.INSULT], [0, 2.0]) < plain
    assert T.clause_score([T.THREAT], [0]) == 0 < T.clause_score([T.THREAT, T.TARGET], [0, 0])


def test_every_language_is_learned(spark):
    """Seventy made-up languages, the last of them with a single text and the first with many copies of one."""
    texts = [(" ".join(words(100 + k, 60)), f"l{k:02}") for k in range(70)]
    model = page_language.train(spark.createDataFrame(texts + texts[:1] * 30, "text string, lang string"), per_language=5)
    assert model.languages == [lang for _, lang in texts]
    pages = spark.createDataFrame([(k, None, f"<p>{text}</p>") for k, (text, _) in enumerate(texts)], "page_id long, url string, html string")
    assert all(r.lang == f"l{r.page_id:02}" for r in page_language.identify_languages(pages, model).collect())
    none = page_language.train(spark.createDataFrame([], "text string, lang string"))
    assert none.languages == [] and {r.lang for r in page_language.identify_languages(pages, none).collect()} == {None}


def test_decoded_columns_spell_the_text(spark):
    texts = docs(spark, [(1, "Né à 中  Paris"), (2, None), (3, "word " * 5000)])
    coded = decode_ids(encode_texts(texts.select("doc_id", "text"), word_tokenizer()), word_tokenizer())
    assert {r.doc_id: r.plain for r in coded.collect()} == {1: "né à 中 paris ", 2: "", 3: "word " * 5000}


def test_page_language_uses_markup_and_host_when_text_is_missing(spark):
    german, english = "und der die nicht schön ist", "and the with not fine is"
    model = page_language.train(spark.createDataFrame([(german, "de"), (english, "en"), (None, "en"), ("x", None)], "text string, lang string"))
    page = lambda i, host, lang, text: (i, f"https://{host}/a", f'<html lang="{lang}"><p>{text * 9}</p></html>')
    pages = [page(i, "a.example.de", "de", german) for i in range(9)] + [page(20 + i, "b.example.com", "en", english) for i in range(9)]
    pages += [(50, "https://a.example.de/x", None), (51, None, '<html lang="en">'), (52, None, None)]
    found = {r.page_id: r for r in page_language.identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()}
    assert len(found) == 21 and found[0].lang == found[50].lang == "de" and found[20].lang == found[51].lang == "en"


def test_empty_tables(spark):
    empty = docs(spark, [(1, "a")]).where("doc_id = 2")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string").where("item_id = 2")
    assert near_duplicates(empty).isEmpty() and one_of_each_group(empty).isEmpty() and shard_documents(empty, 3).isEmpty()
    assert mark_contamination(empty, items).isEmpty() and apply_quality_rules(empty).isEmpty()
    assert language_model.score_texts(empty, F.lit(False)).isEmpty() and encode_texts(empty, word_tokenizer()).isEmpty()
    labels = empty.select("doc_id", F.lit(1).alias("y"))
    assert quality_classifier.score_texts(empty, quality_classifier.train(empty, labels, "y")).isEmpty()
    assert toxicity.score_texts(empty, toxicity.train(empty, labels, "y")).isEmpty()


def test_pipeline_keeps_clean_documents(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [c for c in docs.columns if c != "text"] + ["ids"]
    assert 0.4 * docs.count() < found.count() < docs.count()
