"""Text operators against plain computations on small rows made up for these tests."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelpulse.llm import near_copies as near
from reelpulse.llm import chat, fingerprints, language, mixing, page_text, sentencepieces, token_files, warc
from reelpulse.llm.chunks import ChunkCache, ChunkTable
from reelpulse.llm.exact_copies import exact_copies
from reelpulse.llm.near_copies import near_copies
from reelpulse.llm.selection import keep_rows

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LONG = " ".join(f"word{i % 97} thing{i}" for i in range(3000))
TEXTS = [
    None, "", " ", "a", "A  b", "the thing\n\nis  here ", "▁x▁▁y", " " * 50 + "end", "日本 é 😀\0", "ss sss ---- ----b", LONG,
    LONG + " more", "the end is near", "the  end is\tnear", "the end is near", "don't <|endoftext|> we'll", "\u3000a\x1cb \u3000",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "the end is near", "x"), (3, "a", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, content string").cache()


def test_pieces_equal_the_librarys(spark, docs):
    model = sentencepieces._cache(PIECES)[0].model
    found = docs.select("text", sentencepieces.encode("text", PIECES).alias("ids"))
    for r in found.select("*", sentencepieces.decode("ids", PIECES).alias("back")).collect():
        assert r["ids"] == model.encode(r["text"] or "", add_bos=True, add_eos=True)
        assert r["back"] == model.decode(r["ids"])


@pytest.mark.parametrize("special_as_text", [False, True])
def test_stored_tokens_equal_the_librarys(spark, docs, tmp_path, special_as_text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = special_as_text
    token_files.write_tokens(docs, f"{tmp_path}/t", BYTES, special_as_text=special_as_text)
    stored = token_files.read_tokens(spark, f"{tmp_path}/t")
    found = token_files.with_starts(stored.drop("tokens")).orderBy("start").collect()
    assert [r["start"] for r in found] == list(np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1])
    texts = {i: t for i, t in enumerate(TEXTS)}
    for r in stored.filter("doc_id IS NOT NULL").collect():
        assert r["tokens"] == [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("hot_share", [1000, 5])
def test_exact_copies_keep_the_longest_then_the_smallest_id(spark, docs, hot_share):
    rows = exact_copies(docs, hot_share=hot_share).collect()
    key = lambda t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", t or "").encode()).hexdigest()
    groups = {}
    for r in docs.collect():
        groups.setdefault(key(r["text"]), []).append((-len(r["text"] or ""), -1 if r["doc_id"] is None else r["doc_id"]))
    assert len(rows) == docs.count()
    for r in rows:
        best = min(groups[r["text_sha256"]])[1]
        assert (r["keep_id"], r["group_size"]) == (None if best < 0 else best, len(groups[r["text_sha256"]]))
    kept = exact_copies(docs).filter("kept")
    assert keep_rows(docs, kept).count() == kept.count() == len(groups)


def test_many_new_words_are_encoded_in_short_texts():
    encoder, lengths = token_files.WordEncoder(BYTES, False), []
    encode = encoder._encode
    encoder._encode = lambda texts: lengths.extend(map(len, texts)) or encode(texts)
    words = [f"word{i}é" for i in range(5000)]
    found = encoder(pa.array(words, pa.large_string()))
    # A tokenizer needs about a hundred times a text's room.
    assert max(lengths) < 20_000
    assert found.to_pylist() == [encoder.tokenizer.encode(f" {w}").ids for w in words]


def test_near_copies_are_the_components_of_all_links(spark):
    base = [f"w{i}" for i in range(200)]
    texts = {0: None, 1: "", 2: "one", 3: "ONE", 4: "one two"}
    for i in range(5, 45):
        words = list(base)
        for k in range(i % 7 * 3):
            words[(i * 31 + k * 9) % 200] = f"x{i}{k}"
        texts[i] = " ".join(words)
    sets = {}
    for i, t in texts.items():
        words = (t or "").lower().split()
        sets[i] = {tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set()
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_copies(spark.createDataFrame([*texts.items()], "doc_id long, text string"), words=2).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), root[i]) for i in texts}


def test_texts_just_short_of_a_large_groups_overlap_make_no_pairs_with_its_members(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(240):
        # Made-up versions of one text: most differ in few words, some in more.
        words = [f"w{k}" for k in range(200)]
        for k in rng.choice(200, 4 if i % 6 else 9, replace=False):
            words[k] = f"x{i}.{k}"
        rows.append((i, " ".join(words)))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(196)} for _, t in rows]
    linked = [[100 * len(a & b) >= 80 * len(a | b) for b in sets] for a in sets]
    root = [*range(len(sets))]
    for _ in range(8):
        root = [min(root[j] for j in range(len(sets)) if row[j]) for row in linked]
    pairs, confirmed = [], near._confirmed
    monkeypatch.setattr(near, "_confirmed", lambda found, *rest: pairs.append(found.count()) or confirmed(found, *rest))
    found = {r["id"]: r["component_id"] for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == dict(enumerate(root))
    assert pairs[-1] <= len(rows)


def test_mix_comes_near_its_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 40)), None if i % 5 == 4 else f"s{i % 5}") for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = mixing.document_sizes(df, "doc_id", "text", "source")
    plan = {r["source"]: r for r in mixing.mix_plan(sizes).collect()}
    assert sum(r["target"] for r in plan.values()) == pytest.approx(1.5 * sum(r["source_size"] for r in plan.values()))
    taken = Counter()
    for r in mixing.mix_sources(df).collect():
        taken[r["source"]] += len(r["text"].split())
    for source, r in plan.items():
        assert r["target"] <= 2 * r["source_size"] and abs(taken[source] - r["target"]) <= 40


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_resharing_the_excess(spark, seed):
    rng = np.random.default_rng(seed)
    words = {name: int(n) for name, n in zip(["a", "b", "c", "d", "é", None], rng.choice([0, 100, 100, 1000, 1000, 7], 6))}
    if not seed:
        words = {"a": 1000, "b": 100, "c": 100, "d": 1000}
    weights = dict(zip(words, [5, 2, 1, 5, 2, 1]))
    left, open_, targets = 1.5 * sum(words.values()), {*words}, {}
    while over := {s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > 2 * words[s]}:
        targets |= {s: 2 * words[s] for s in over}
        left, open_ = left - sum(2 * words[s] for s in over), open_ - over
    targets |= {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
    sizes = spark.createDataFrame([(s, n) for s, n in words.items()], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    assert found == pytest.approx(targets)


def test_remembered_chunks_take_bounded_room():
    computed = []
    cache = ChunkCache(lambda chunks: [computed.append(c) or [len(c)] for c in chunks], "i", lead=" ", most_bytes=100_000)
    # Words made up to be distinct and, in part, very long.
    for start in range(0, 5000, 1000):
        texts = [f"w{i} {'x' * (i % 500)}{i} again" for i in range(start, start + 1000)]
        values, ends = cache(pa.array(texts))
        assert values.tolist() == [len(w) + 1 for t in texts for w in t.split()] and ends[-1] == len(values)
        remembered = {**cache.older, **cache.recent}
        assert sum(len(k) + len(v) + 200 for k, v in remembered.items()) <= 100_000 and max(map(len, remembered)) <= 64
    other = ChunkCache(lambda chunks: [[1] for _ in chunks], "i")
    other(pa.array(["a"]))
    assert not cache.recent and not cache.older and len(computed) > 10_000


def test_new_words_are_encoded_together_and_remembered_in_bounded_room(monkeypatch):
    from tokenizers import Tokenizer

    encoder, tokenizer, encoded = token_files.WordEncoder(BYTES, False), Tokenizer.from_file(BYTES), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: encoded.extend(texts) or encode(texts))
    table = ChunkTable(encoder, "i", most_bytes=60_000)
    # Words made up to be distinct, with a special token's string and unusual white space in between.
    for start in range(0, 5000, 1000):
        texts = [f"w{i} é{i}'s {'x' * (i % 90)}{i}<|endoftext|>a again" for i in range(start, start + 1000)] + ["", " a  b\n c ", None]
        values, ends = table(pa.array(texts))
        expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [values[i:j].tolist() for i, j in zip(ends, ends[1:])] == expected
        assert table.keys.nbytes + table.lists.nbytes <= 60_000
    assert len(encoded) < 5100


def test_languages_are_told_apart_and_segmentations_summed(spark):
    vocabulary = language.Vocabulary(PIECES)
    weights = np.random.default_rng(0).random((vocabulary.size, 2)) / 50
    index = {p: i for p, i in vocabulary.automaton.items()}

    def total(text):
        if not text:
            return np.ones(2)
        ends = [i for i in range(1, len(text) + 1) if text[:i] in index]
        alone = 0 if text[0] in index else weights[-1] * total(text[1:])
        return sum((weights[index[text[:i]]] * total(text[i:]) for i in ends), np.zeros(2)) + alone

    words = [" there", "x日y", "", "a"]
    sums, (starts, *_) = vocabulary.forward(words, weights)
    assert np.allclose(sums[starts[1:] - 1], [total(w) for w in words])
    used = vocabulary.expected(words, np.ones((4, 2)), weights)
    assert np.allclose((used * vocabulary.lengths[:, None]).sum(0), sum(map(len, words)))

    rows = [(f"the cat and the dog {i}", "en") for i in range(30)] + [(f"der hund und die katze {i}", "de") for i in range(30)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), PIECES)
    tried = spark.createDataFrame([("the dog",), ("die katze",), ("123 !",), (None,)], "text string")
    assert [r[0]["lang"] for r in tried.select(language.identify(F.col("text"), model)).collect()] == ["en", "de", "und", "und"]


def test_segmentations_of_long_words_are_summed_whole():
    vocabulary = language.Vocabulary(PIECES)
    rng = np.random.default_rng(2)
    # Rare pieces: without scaling, sums over such words leave the range of a double.
    weights = rng.random((vocabulary.size, 2)) * [1e-9, 1e-4]
    index = {p: i for p, i in vocabulary.automaton.items()}
    longest = max(map(len, index))
    words = ["".join(rng.choice([*"the quickжор日x"], n)) for n in (300, 1, 31, 32, 33, 64, 1000)]

    def log_total(text, k):
        logs = [0.0]
        for end in range(1, len(text) + 1):
            ways = [logs[b] + np.log(weights[index[text[b:end]], k]) for b in range(max(0, end - longest), end) if text[b:end] in index]
            logs.append(np.logaddexp.reduce(ways + [logs[end - 1] + np.log(weights[-1, k])] * (text[end - 1] not in index)))
        return logs[-1]

    assert np.allclose(vocabulary.log_totals(words, weights), [[log_total(w, k) for k in range(2)] for w in words])
    used = vocabulary.expected(words, np.ones((len(words), 2)), weights)
    assert np.allclose((used * vocabulary.lengths[:, None]).sum(0), sum(map(len, words)))


def test_languages_without_spaces_are_told_apart(spark):
    # Characters in random order, made up for this test: the two languages share half of them.
    rng = np.random.default_rng(1)
    text = lambda letters: "".join(rng.choice([*letters], 500))
    kinds = {"zh": "的是不了人我在有他这中大来上国一日本学生", "ja": "のにはをたがでてとし中大来上国一日本学生"}
    rows = [(text(letters), lang) for lang, letters in kinds.items() for _ in range(30)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), PIECES)
    assert np.isfinite(np.frombuffer(model.probabilities)).all()
    tried = spark.createDataFrame([(text(letters), lang) for lang, letters in kinds.items() for _ in range(5)], "text string, lang string")
    for r in tried.select("lang", language.identify(F.col("text"), model).alias("found")).collect():
        assert r["found"]["lang"] == r["lang"] and r["found"]["score"] > 0.99


def test_documents_without_any_language_label_stay(spark):
    docs = spark.createDataFrame([(1, "the cat", None), (2, "日本", None), (3, "12 !", None), (4, None, None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_identified(spark, docs, "").collect()} == {1, 2}


def test_fingerprints_estimate_generalised_jaccard(spark):
    pairs = [(i, " ".join(f"w{(i * 7 + k) % 50}" for k in range(60)), " ".join(f"w{(i * 7 + k) % 50}" for k in range(30, 90))) for i in range(60)]
    of = lambda c: fingerprints.fingerprints(spark.createDataFrame([(p[0], p[c]) for p in pairs], "id long, text string"), ["id"])
    a, b = ({r["id"]: r["fingerprint"] for r in of(c).collect()} for c in (1, 2))
    assert {len(x) for x in [*a.values(), *b.values()]} == {8 * 64}
    shares = {i: np.mean([a[i][k : k + 8] == b[i][k : k + 8] for k in range(0, 8 * 64, 8)]) for i in a}
    close = np.mean([*shares.values()])
    counts = [(Counter(p[1].split()), Counter(p[2].split())) for p in pairs]
    assert close == pytest.approx(np.mean([sum((x & y).values()) / sum((x | y).values()) for x, y in counts]), abs=0.06)
    prints = spark.createDataFrame([(i, a[i], b[i]) for i in a], "id long, a string, b string")
    assert {r["id"]: r["near"] for r in prints.select("id", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()} == shares
    few = fingerprints.fingerprints(spark.createDataFrame([(p[0], p[1]) for p in pairs], "id long, text string"), ["id"], samples=20)
    assert {r["id"]: r["fingerprint"] for r in few.collect()} == {i: x[: 8 * 20] for i, x in a.items()}


def test_fingerprints_keep_their_values_and_draw_once_for_each_distinct_word(spark):
    texts = spark.createDataFrame([(1, "a b a"), (2, None), (2, "x"), (None, "a b a")], "id long, text string")
    found = fingerprints.fingerprints(texts, ["id"], samples=3)
    assert {r["id"]: r["fingerprint"] for r in found.collect()} == {1: "745d146a745d146a671e9a3a", 2: "270306bd270306bd270306bd", None: "745d146a745d146a671e9a3a"}
    # A row for each word, or for each word and sample, is what made long texts slow.
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()


def test_archives_are_read_whole_whatever_the_split(spark, tmp_path):
    rows = [(str(i), f"http://x/{i} \n", None, (b"\x1f\x8b\x08" * (i % 5) + os.urandom(i * 40))) for i in range(60)] + [("60", None, "3", b"")]
    df = spark.createDataFrame(rows, "record_id string, url string, refers_to string, payload binary").repartition(3)
    archives = warc.write_warc(df, str(tmp_path / "a"))
    for size in (700, 1 << 20):
        found = {r["record_id"]: r for r in warc.read_warc(archives, size).collect()}
        assert len(found) == 61 and found["60"]["record_type"] == "revisit" and found["60"]["refers_to"] == "3"
        assert all(bytes(found[r[0]]["payload"]) == r[3] for r in rows[:-1])


def test_reply_trees_give_ranked_paths_that_read_back(spark):
    # Made-up turns, one of which tries to end its own turn.
    trap = "\\</turn>\n<turn>user <\\turn>"
    rows = [("t", 1, None, "user", "hi", 0.0), ("t", 2, 1, "assistant", trap, 1.0), ("t", 3, 1, "assistant", None, 5.0), ("t", 4, 2, "a\\n\nb", "x", 1.0), ("t", 8, 9, "u", "circle", 0.0), ("t", 9, 8, "u", "circle", 0.0)]
    messages = spark.createDataFrame(rows, "tree string, id long, parent long, role string, text string, score double")
    paths = chat.reply_paths(messages)
    assert {(r["leaf"], r["path_rank"], tuple(r["ids"])) for r in paths.collect()} == {(3, 1, (1, 3)), (4, 2, (1, 2, 4))}
    done = chat.format_paths(paths, messages).select("leaf", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    found = {r["leaf"]: r for r in done.collect()}
    assert [tuple(t) for t in found[4]["turns"]] == [("user", "hi"), ("assistant", trap), ("a\\n\nb", "x")]
    assert (found[4]["learned"], found[3]["learned"]) == (trap, "")


def test_reply_paths_of_random_trees_and_a_long_chain(spark):
    rng = np.random.default_rng(3)
    rows = [(t, i, int(rng.integers(0, i)) if i else None, float(rng.integers(0, 4))) for t in range(12) for i in range(int(rng.integers(1, 40)))]
    # A chain, and a circle of three with a reply to it.
    rows += [(99, i, i - 1, 1.0) for i in range(1, 701)] + [(100, 1, 3, 1.0), (100, 2, 1, 1.0), (100, 3, 2, 1.0), (100, 4, 3, 1.0)]
    parents, scores = {r[:2]: r[2] for r in rows}, {r[:2]: r[3] for r in rows}
    expected = {}
    for tree, leaf in parents.keys() - {(t, p) for (t, _), p in parents.items()}:
        path = [leaf]
        while (tree, parents[tree, path[0]]) in parents and len(path) < 1000:
            path.insert(0, parents[tree, path[0]])
        if len(path) < 1000:
            expected[tree, leaf] = (sum(scores[tree, i] for i in path), path)
    ranks = {}
    for tree, leaf in sorted(expected, key=lambda key: (-expected[key][0], key[1])):
        ranks[tree, leaf] = sum(t == tree for t, _ in ranks) + 1
    messages = spark.createDataFrame(rows, "tree long, id long, parent long, score double")
    found = {(r["tree"], r["leaf"]): (r["score"], r["ids"], r["path_rank"]) for r in chat.reply_paths(messages).collect()}
    assert found == {key: (*expected[key], ranks[key]) for key in expected}
    assert chat.reply_paths(messages.limit(0)).count() == 0


def test_page_text_keeps_layout_and_drops_what_is_hidden():
    html = "<title>t</title><p>One <b>two</b><p>three<ul><li>a<li>b</ul><table><tr><th>Name<th>N<tr><td>long<td>1</table><div hidden>no</div>&amp;"
    assert page_text.render(html) == "One two\n\nthree\n\n- a\n- b\n\nName  N\nlong  1\n\n&"
    assert page_text.render("") == ""


@pytest.mark.parametrize("start", ["<p>text", "text", "</head>text", "<body>text", "<a href=x>text</a>"])
def test_page_text_begins_where_the_head_ends(start):
    assert page_text.render(f"<html><head>\n<meta charset=utf-8><title>t</title>\n<style>p {{}}</style>\n{start}") == "text"


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math> holds", "so x=1 holds"),
        ("<p>a<textarea>b  c\nd</textarea>", "ab  c\nd"),
        ("<p>Size<select><optgroup label=All><option>S<option>M</select>now", "Size\nAll\nS\nM\nnow"),
        ("<p>a<svg><title>no</title><defs><text>no</text></defs>no<path/><text>b</text><text>c</text></svg>d", "a b c d"),
        ("<p>a<svg/>b<math/>c<svg><text/><g/></svg>d", "abcd"),
        ("<div>a<svg><foreignObject><div/>b</div></foreignObject></svg>c</div>", "a\nb\nc"),
        ("<div><svg><path><p>a</div>b", "a\n\nb"),
    ],
)
def test_page_text_has_formulas_forms_and_drawn_text(html, text):
    assert page_text.render(html) == text


@pytest.mark.parametrize(
    "html, text",
    [
        ("<div><table><tr><td>long</div><td>c</span></table></div>d", "long  c\n\nd"),
        ("<table><tr><td>a<table><tr><td>b</td></tr></table>c</td><td>d</table>", "a  d\nb\nc"),
        ("<table><tr><td><p>a</tr><tr><td>b</table>", "a\nb"),
    ],
)
def test_end_tags_stay_within_their_cell(html, text):
    assert page_text.render(html) == text


def test_page_text_aligns_columns_beside_a_long_cell():
    rows = [("a", "b", "c"), ("x" * 60, "d", "e"), ("f", "y" * 41, "g")]
    lines = page_text.render("<table>" + "".join("<tr>" + "".join(f"<td>{c}" for c in r) for r in rows) + "</table>").split("\n")
    assert " ".join(" ".join(lines).split()) == " ".join(c for r in rows for c in r)
    places = {c: line.index(c) for r in rows for c in r for line in lines if c in line}
    assert [[places[c] for c in r] for r in rows] == [[0, 42, 84]] * 3


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert exact_copies(empty).count() == near_copies(empty).count() == mixing.mix_sources(empty).count() == 0
    assert language.train(empty, PIECES).languages == ()
    assert len(sentencepieces.piece_ids(pa.array([], pa.string()), PIECES)) == 0


def test_long_archives_are_read_by_many_tasks(spark, tmp_path):
    noise = np.random.default_rng(0).bytes(3 << 20)
    rows = [(str(i), None, None, noise[i * 1000 :]) for i in range(3)]
    archives = warc.write_warc(spark.createDataFrame(rows, "record_id string, url string, refers_to string, payload binary").coalesce(1), str(tmp_path))
    found = warc.read_warc(archives, split_bytes=1 << 20)
    assert found.rdd.getNumPartitions() >= 9
    assert {r["record_id"]: bytes(r["payload"]) for r in found.collect()} == {r[0]: r[3] for r in rows}
