"""The text operators against brute-force versions, on small rows made up for the tests.

They include null and empty texts, ties, repeated rows, empty tables and columns with clashing names.
The credentials below are invented.
"""

import collections
import json
import os
import random

import numpy as np
import pytest

from crestline.llm import bpe, fingerprints, language, near_duplicates, packing, quality, secrets, substrings, token_counts, tool_calls

SCHEMA = "doc_id long, text string, source string, lang string, row string, n_words long"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def corpus():
    rnd = random.Random(7)
    words = [a + b for a in ("ba", "ko", "mi", "tu", "re", "É") for b in ("na", "so", "li", "du", "x.", "")]
    texts = [" ".join(rnd.choices(words, k=rnd.choice((1, 3, 30, 200)))) for _ in range(40)]
    texts += [texts[5], texts[6] + " end", " ".join(texts[7].split()[:-1] + ["changed"]), texts[8].upper() if len(texts[8]) else "A"]
    texts += [None, "", " \n\t ", "one", "la la la la " * 30, "a\nb\na\nb\n\n", "x" * 50_000]
    return [(i, t, f"s{i % 3}" if i % 7 else None, None, "kept", 9) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return [w.decode() for w in (text or "").encode().split()]


@pytest.mark.parametrize("width", [5, 20, 50])
def test_repeated_passages(docs, nothing, width):
    rows = {r[0]: split(r[1]) for r in corpus()}
    first, want = {}, {}
    for d, words in sorted(rows.items()):
        for i in range(len(words) - width + 1):
            first.setdefault(tuple(words[i : i + width]), (d, i))
    for d, words in rows.items():
        covered = {j for i in range(len(words) - width + 1) if first[tuple(words[i : i + width])] != (d, i) for j in range(i, i + width)}
        want[d] = (len(words), len(covered), " ".join(w for i, w in enumerate(words) if i not in covered))
    got = substrings.remove_repeats(docs, width=width, sketch_bits=20)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in got.collect()} == want
    assert {r["row"] for r in got.collect()} == {"kept"}
    assert substrings.remove_repeats(nothing, width=width, sketch_bits=20).count() == 0


def test_a_frequent_phrase_is_spread_over_groups(spark):
    phrase = " ".join(f"footer{i}" for i in range(12))
    texts = [" ".join(f"w{d}x{i}" for i in range(30)) + f" {phrase} " + " ".join(f"v{d}x{i}" for i in range(30)) for d in range(400)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[3], texts[9]])), "doc_id long, text string").repartition(4)
    groups = substrings.repeated_blocks(docs, "doc_id", "text", 20, 8, 20).groupBy("part").count()
    assert groups.agg({"count": "max"}).first()[0] <= 8
    got = {r["doc_id"]: r["n_removed"] for r in substrings.remove_repeats(docs, sketch_bits=20).where("n_removed > 0").collect()}
    assert got == {400: 72, 401: 72}


def test_layout_is_kept_around_removed_words():
    raw = b" a  b\nc d \n"
    assert substrings._without(raw, raw.split(), np.array([True, False, True, True])) == b" a  c d \n"
    assert substrings._without(raw, raw.split(), np.array([True] * 4)) == raw


def test_near_duplicates(docs, nothing):
    sets = {}
    for d, text, *_ in corpus():
        w = split("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[d] = {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()
    root = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs, size=3).collect()}
    assert got == {d: (len(s), root[d], root[d] == d) for d, s in sets.items()}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_every_signature_pair_within_the_distance_shares_a_key():
    import pyarrow as pa

    rnd = np.random.default_rng(3)
    for _ in range(50):
        one = rnd.integers(0, 1 << 16, near_duplicates.SYMBOLS).astype(np.uint16)
        two = one.copy()
        two[rnd.permutation(len(one))[: near_duplicates.DISTANCE]] ^= 1
        batch = pa.record_batch({"doc": pa.array([1, 2]), "signature": pa.array([one.tobytes(), two.tobytes()])})
        keys = next(near_duplicates.chunk_keys([batch])).column(0).to_numpy().reshape(2, -1)
        assert (keys[0] == keys[1]).any()


def test_languages(spark, nothing):
    rnd = random.Random(1)
    stems = {"aa": ["tion", "the", "ing"], "bb": ["keit", "der", "ung"]}
    text = lambda k: " ".join("".join(rnd.choices(stems[k], k=2)) for _ in range(40))
    model = language.fit(spark.createDataFrame([(text(k), k) for k in stems for _ in range(20)], "text string, lang string"))
    rows = [(text(k), k) for k in stems for _ in range(20)] + [(None, "und"), ("", "und"), ("12 !", "und")]
    got = language.identify(spark.createDataFrame(rows, "text string, want string"), model).collect()
    assert all(r["lang_pred"] == r["want"] and 0 <= r["score"] <= 1 for r in got)
    empty = language.fit(nothing)
    assert language.identify(spark.createDataFrame(rows, "text string, want string"), empty).where("lang_pred = 'und'").count() == len(rows)


def test_phrases_equal_a_greedy_search(spark):
    rnd = random.Random(8)
    rows = [("".join(rnd.choices("abc é", k=60)), "aa") for _ in range(9)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string").coalesce(1), excerpts=3, excerpt_chars=30)
    import pyarrow as pa

    texts = ["".join(rnd.choices("abc éx", k=n)) for n in (1, 5, 80, 170)]
    counts, sizes = language.phrase_counts(model, pa.array(texts))
    # The sample's substrings, as the automaton accepts them.
    def accepts(part):
        at = 0
        for symbol in part:
            at = int(model.steps[0][at + int(model.columns[symbol])])
            if at < 0:
                return False
        return True

    for text, count, size in zip(texts, counts[:, 0], sizes, strict=True):
        body, phrases, part = bytes(language.symbols(pa.array([text]))[0]), 1, b""
        for symbol in body:
            longer = part + bytes([symbol])
            if not accepts(longer):
                # A symbol that the sample lacks stands before the next phrase.
                phrases, longer = phrases + 1, longer[-1:] if accepts(longer[-1:]) else b""
            part = longer
        assert (count, size) == (phrases if body else 0, len(body))


def test_noise_reads_worse_than_text(spark):
    rnd = random.Random(9)
    words = ["".join(rnd.choices("etaoinshrdlu", k=rnd.randint(2, 9))) for _ in range(300)]
    text = lambda: " ".join(rnd.choices(words, k=80))
    model = language.fit(spark.createDataFrame([(text(), "aa") for _ in range(60)], "text string, lang string"))
    rows = [(text(), False), ("".join(rnd.sample(text(), 400)), True), ("xq", False), ("", True), (None, True), ("12", True)]
    got = language.identify(spark.createDataFrame(rows, "text string, want boolean"), model).collect()
    assert [r["is_noise"] for r in got] == [w for _, w in rows]


def test_copies_do_not_crowd_out_other_texts(spark):
    texts = [(f"text {i} " + "abcdefgh"[i % 8] * 5, "aa") for i in range(20)]
    alone, crowded = (language.fit(spark.createDataFrame(x, "text string, lang string")) for x in (texts, texts + texts[:10] * 50))
    assert [x.tolist() for x in alone.steps] == [x.tolist() for x in crowded.steps]


def test_suffix_automaton_knows_every_substring():
    moves = language.suffix_automaton(b"abcbcabb")

    def accepts(x):
        state = 0
        for c in x:
            state = moves[state].get(c)
            if state is None:
                return False
        return True

    for n in range(1, 5):
        for i in range(200):
            x = bytes(random.Random(i * n).choices(b"abc", k=n))
            assert accepts(x) == (x in b"abcbcabb")


@pytest.mark.parametrize("cut", [True, False])
def test_packing_respects_all_limits(cut):
    rnd = np.random.default_rng(2)
    tokens = rnd.integers(1, 60, 300)
    sizes = np.stack([tokens, np.ones(300, int), (tokens * rnd.random(300)).astype(int)], axis=1)
    rows = packing.place(sizes, np.array([64.0, 5.0, 40.0]), cut)
    sequences, seen = collections.defaultdict(list), collections.Counter()
    for example, start, size, sequence, offset in rows:
        assert start == seen[example]
        seen[example] += size
        sequences[sequence].append((offset, size))
    assert seen == dict(enumerate(tokens.tolist()))
    for parts in sequences.values():
        assert [o for o, _ in parts] == np.cumsum([0, *(n for _, n in parts)])[:-1].tolist()
        assert len(parts) <= 5 and sum(n for _, n in parts) <= 64


@pytest.mark.parametrize("cut", [True, False])
def test_packing_counts_loss_tokens_by_their_mask(spark, cut):
    """Examples with the loss at their end, as answers behind long questions have it."""
    rnd = np.random.default_rng(6)
    rows, masks = [], {}
    for i, n in enumerate([3000, *rnd.integers(1, 900, 150).tolist(), 0]):
        mask = np.arange(n) >= n - n // 3
        masks[i] = mask if i % 10 else np.ones(n, bool)
        rows.append((i, 0, n, np.arange(n, dtype="<u4").tobytes(), mask.astype(np.uint8).tobytes() if i % 10 else None))
    rows = rows if cut else rows[1:]
    examples = spark.createDataFrame(rows, "doc_id long, start long, doc_tokens long, ids binary, mask binary").repartition(3)
    seen, loss, size, parts = collections.defaultdict(list), collections.Counter(), collections.Counter(), collections.Counter()
    for r in packing.pack(examples, 2048, 6, 600, "mask", cut).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == list(range(r["start"], r["start"] + r["length"]))
        seen[r["doc_id"]] += range(r["start"], r["start"] + r["length"])
        loss[r["sequence_id"]] += int(masks[r["doc_id"]][r["start"] : r["start"] + r["length"]].sum())
        size[r["sequence_id"]] += r["length"]
        parts[r["sequence_id"]] += 1
    assert {i: sorted(x) for i, x in seen.items()} == {r[0]: list(range(r[2])) for r in rows if r[2]}
    whole = {r[0] for r in rows if masks[r[0]].sum() > 600}
    assert max(size.values()) <= 2048 and max(parts.values()) <= 6
    assert max(loss.values()) <= 600 if cut else sum(n > 600 for n in loss.values()) == len(whole)


def test_secrets_report_weak_parts_only_together(spark):
    token = "Zk3" + "aB9x" * 6
    rows = [("alone " + token,), (f"user: bob99 {token} https://db.example.com/x",), ("user: bob99",), ("password = hunter2222 x",), (None,),
            ("token: secret : longvalue123",), ("AKIA" + "A1" * 8 + " " + "0f" * 16,)]
    got = secrets.find_secrets(spark.createDataFrame(rows, "text string"), replacement="*").collect()
    kinds = {i: [s["kind"] for s in r["spans"]] for i, r in enumerate(got)}
    assert kinds == {0: [], 1: ["login", "token", "endpoint"], 2: [], 3: ["assign"], 4: [], 5: [], 6: ["access", "hex"]}
    assert got[3]["text"] == "* x" and got[4]["text"] is None and got[2]["text"] == "user: bob99"


def test_plain_links_are_no_credentials(spark):
    """Links and keys are made up for the test."""
    link, key = "https://www.nytimes.com/2019/05/12/us/Some-Title-Here.html", "Zk3" + "aB9x" * 6
    clean = [f"see {link}", f"{link} and {link.replace('12', '13')}", f"user: bob99 wrote {link}", f"https://a.example/{key} {link}"]
    linked = {f"{key} for {link}": "* for *", f"x ftp://bob:pw1@host.example/a y {link}": f"x * y {link}",
              f"https://a.example/?id=1&key={key} {link}": f"* {link}", f"user: bob99 at https://a.example/hook/{key}": "* at *"}
    docs = spark.createDataFrame([(x,) for x in [*clean, *linked]], "text string")
    assert [r["text"] for r in secrets.find_secrets(docs, replacement="*").collect()] == [*clean, *linked.values()]


def test_sketch_differences_are_exact(docs):
    import pyarrow as pa

    texts = pa.array([r[1] for r in corpus()])
    one, two = fingerprints.passages(texts), fingerprints.passages(texts.take(pa.array([*range(1, len(texts)), 0])))
    digest, owner = fingerprints.difference(one, two)
    for i in range(len(texts)):
        a, b = (set(x[0][x[1][i] : x[1][i + 1]].tolist()) for x in (one, two))
        assert sorted(digest[owner == i].tolist()) == sorted(a ^ b)
    got = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next(docs).collect()}
    rows = corpus()
    assert got == {r[0]: rows[r[0] - 1][1] for r in rows}


def test_stored_fingerprints_tell_their_likeness(spark):
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(["new", *words[1:]]), " ".join(words[::-1]), "", " \n"]
    pairs = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    rows = fingerprints.compare_versions(pairs, "a", ["b"]).collect()
    alone = [fingerprints.likeness(r["a_fingerprint"], r["b_fingerprint"]) for r in rows]
    assert all(x is None or abs(x - r["b_likeness"]) < 1e-12 for x, r in zip(alone, rows, strict=True))
    assert alone[1] > 0.9 and alone[2] is None and alone[0] == alone[19] == 1.0


def test_shared_scores_equal_single_words():
    scores = {"a": -1.0, "b": -2.0, "ab": -2.5, "abc": -3.0, "c": -4.0, "bc": -3.5}
    words = {"".join(random.Random(i).choices("abcé", k=i % 9)) for i in range(400)}
    assert token_counts.segment_counts(words, scores) == {w: token_counts.segment_counts([w], scores)[w] for w in words}
    assert token_counts.segment_counts(["abcé", "", "cab"], scores) == {"abcé": 3, "": 0, "cab": 2}


def test_token_counts_equal_a_search_of_all_segmentations():
    rnd = random.Random(8)
    pieces = {"".join(rnd.choices("abé", k=rnd.randrange(1, 5))) for _ in range(25)} - {"é"}
    scores = {piece: -rnd.uniform(1, 9) for piece in sorted(pieces)}
    unknown = min(scores.values()) - 10

    def best(word):
        if not word:
            return 0.0, 0
        size = len(word[0].encode())
        options = [(unknown * size, size, word[1:])] + [(scores[word[:n]], 1, word[n:]) for n in range(1, len(word) + 1) if word[:n] in scores]
        return max((score + best(rest)[0], tokens + best(rest)[1]) for score, tokens, rest in options)

    words = {"".join(rnd.choices("abé", k=rnd.randrange(9))) for _ in range(150)}
    assert token_counts.segment_counts(words, scores) == {w: best(w)[1] for w in words}


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_bpe_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    content = open(path, encoding="utf-8").read()
    own, library, rnd, spelled = bpe.Encoder(content), Tokenizer.from_file(path), random.Random(5), bpe.token_bytes(json.loads(content))
    for _ in range(3000):
        text = "".join(rnd.choices("aabeethin  \n\t\x1c\xa0'stléd日😀!.-=12<|", k=rnd.randint(0, 40))) + rnd.choice(["", "<|endoftext|>a"])
        ids = np.frombuffer(own.encode(text), "<i4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert b"".join(spelled[i] for i in ids).decode() == text


@pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
def test_bpe_round_trip_of_odd_rows(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    texts = [None, "", "one two", "<|endoftext|>", "日本 é\n\n x", None, "long " * 50_000, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    ids = bpe.encode(docs, path)
    assert {r["doc_id"]: r["decoded"] for r in bpe.decode(ids, path).collect()} == {i: x or "" for i, x in enumerate(texts)}
    nulls = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert [r["decoded"] for r in bpe.decode(nulls, path).collect()] == ["", ""]


def test_quality_measures(docs, nothing):
    want = {}
    for d, text, *_ in corpus():
        w, lines = split(text), [x for x in (text or "").split("\n") if split(x)]
        count = collections.Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        repeated = {j for i in range(len(w) - 2) if count[tuple(w[i : i + 3])] > 1 for j in range(i, i + 3)}
        want[d] = (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
    rows = quality.host_verdicts(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) for r in rows} == want
    assert all(not r["kept"] for r in rows if r["base_failed"])
    assert quality.host_verdicts(nothing).count() == 0


def test_windows_of_long_texts_are_told_apart(spark):
    """Two million different words, then a few that repeat."""
    docs = spark.range(1).selectExpr("id AS doc_id", "concat_ws(' ', transform(sequence(1, 2000000), i -> hex(i)), 'x y z x y z') AS text")
    assert quality.measures(docs).first()["n_repeat_words"] == 6


def test_one_bad_host_loses_all_its_documents(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 20 == 0 or i >= 100 else "short", "bad" if i < 100 else f"good{i % 4}") for i in range(500)]
    got = quality.host_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r["kept"] == (r["source"] != "bad") for r in got)


def test_tool_calls(spark):
    schema = '{"type":"object","required":["q"],"properties":{"q":{"type":"string"}},"additionalProperties":false}'
    calls = [(1, 5, "c", "find", '{"q":"é"}', ["b"]), (1, 6, "b", "find", '{"z":1, "q":2}', ["a", "gone"]), (1, 7, "a", "find", "{", None),
             (1, 9, "x", "other", "{}", ["y"]), (1, 9, "y", "find", '{"q":""}', ["x"]), (1, 9, "self", "find", '{"q":""}', ["self"]), (2, None, None, None, None, None)]
    results = [(1, 8, "c", "late"), (1, 6, "c", "first"), (1, 8, "b", None), (3, 1, "c", "elsewhere"), (1, 1, None, "lost")]
    got = {r["call_id"][:7]: r for r in tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, uses array<string>"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, result string"),
        spark.createDataFrame([("find", schema)], "name string, schema string")).collect()}
    assert {k: r["step"] for k, r in got.items()} == {"a": 0, "b": 1, "c": 2, "x": None, "y": None, "self": None, "unnamed": 0}
    assert got["c"]["message"] == '{"arguments":{"q":"é"},"id":"c","name":"find","result":"first"}' and got["c"]["n_results"] == 2
    assert got["c"]["problems"] == [] and got["b"]["problems"] == ["$.q is not of type string", "$.z is not known"]
    assert "arguments are not JSON" in got["a"]["problems"] and "tool has no schema" in got["x"]["problems"]


def test_odd_arguments_and_schemas_are_reported():
    def problems(arguments, schema='{"type":"object"}'):
        return tool_calls.checked(arguments, schema)[1]

    assert tool_calls.canonical(tool_calls.checked('{"a":"\\ud800é"}', "{}")[0]) == '{"a":"\\ud800é"}'
    assert problems('{"a":1e999}') == problems("[" * 100_000) == problems('{"a":NaN}') == ["arguments are not JSON"]
    either = '{"properties":{"a":{"type":["string","null"]},"n":{"type":"integer"}}}'
    assert problems('{"a":null,"n":1.0}', either) == []
    assert problems('{"a":1,"n":1.5}', either) == ["$.a is not of type string or null", "$.n is not of type integer"]
    for schema in ("{", "[1]", '{"type":"text"}', '{"required":5}', '{"properties":{"a":3}}'):
        assert problems('{"a":1}', schema) == ["tool has no valid schema"]
    assert problems(None, None) == ["tool has no schema"]


def test_steps_of_long_chains_need_no_gathering(spark, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(tool_calls, "connected_components", None)
        needs = [(i, i - 1) for i in range(1, 100)] + [(200, 201), (201, 202), (202, 200), (203, 200), (300, 300)]
        got = dict(tool_calls.call_steps(spark.createDataFrame(needs, "a long, b long")).collect())
    assert got == {i: i for i in range(1, 100)} | dict.fromkeys((200, 201, 202, 203, 300))


def test_steps_are_the_longest_ways(spark):
    rnd = random.Random(3)
    needs = {i: {rnd.randrange(max(0, i - 9), i) for _ in range(rnd.choice((1, 1, 1, 2, 3)))} for i in range(1, 120)}
    want = {0: 0}
    for i, others in needs.items():
        want[i] = 1 + max(want[x] for x in others)
    # A circle, a call that needs it among others, and one behind that.
    needs |= {500: {501}, 501: {500}, 502: {500, 7}, 503: {502}, 504: {504, 3}}
    want |= dict.fromkeys((500, 501, 502, 503, 504))
    got = tool_calls.call_steps(spark.createDataFrame([(a, b) for a, x in needs.items() for b in x], "a long, b long")).collect()
    assert len(got) == len(needs) and {r["key"]: r["step"] for r in got} | {0: 0} == want
