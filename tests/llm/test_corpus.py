"""Corpus operators against brute force, round trips and held-out rows. All texts,
conversations and personal data here are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakeweave.llm import chat, decontamination, line_rules, packing, passages, pseudonyms, sharding, simhash, site_quality, toxicity
from lakeweave.llm.components import connected_components
from lakeweave.llm.words import find_words, UNSPACED

RANDOM = random.Random(5)
VOCABULARY = ["".join(RANDOM.choices("abcdeéöß", k=RANDOM.randint(1, 7))) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choices(VOCABULARY, k=n))


BASE = [prose(120), prose(60) + "\n" + prose(90), prose(300)]
PASSAGE = prose(70)
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "One two",
    "same words " * 40,
    *BASE,
    BASE[0],
    BASE[0] + " x",
    prose(40) + " " + PASSAGE + " " + prose(35),
    prose(90) + "\n" + PASSAGE,
    prose(60_000),
    "#tag | a & b\r\nA line\nA line\n\nA line",
]
#: Columns that operators use as names for their own results.
SCHEMA = "doc_id bigint, text string, source string, lang string, score string, key string, hash string"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "h", None, "s", "k", "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[8], (None, "no id", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_simhash_fingerprints_and_groups(documents, nothing):
    def expected(text):
        found = words(lower(text))
        shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        return value - (1 << 64) if value >> 63 else value

    got = simhash.near_duplicate_groups(documents).collect()
    assert len(got) == len(TEXTS) + 2
    prints = {i: expected(t) for i, t in enumerate(TEXTS)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    for row in got:
        if row.doc_id is not None:
            assert (row.fingerprint, row.component_id) == (prints[row.doc_id], group[row.doc_id])
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_pattern_masks_miss_no_close_pair():
    masks = simhash.pattern_masks(3)
    for _ in range(2000):
        difference = sum(1 << b for b in RANDOM.sample(range(64), 3))
        assert any(not difference & m for m in masks)


def test_index_links_like_brute_force():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 1 << 63, 300, dtype=np.uint64)[rng.integers(0, 300, 1500)]
    for _ in range(4):
        values = values ^ np.where(rng.random(1500) < 0.5, np.uint64(1) << rng.integers(0, 64, 1500, dtype=np.uint64), np.uint64(0))
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 3
    labels = np.arange(len(values))
    while not np.array_equal(labels, new := np.array([labels[row].min() for row in near])):
        labels = new
    got = simhash.link_close(values, 3)
    assert len(set(zip(got.tolist(), labels.tolist()))) == len(set(got.tolist())) == len(set(labels.tolist()))


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


@pytest.mark.parametrize("part_bytes", [decontamination.PART_BYTES, 150])
def test_contamination_like_brute_force(spark, documents, part_bytes):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, BASE[1][100:400].upper()), (2, "One, TWO"), (3, None), (4, ""), (5, PASSAGE), (6, PASSAGE), (None, "a line")]
    windows = defaultdict(set)
    for item, text in items:
        found = pattern.findall(lower(text))
        size = min(13, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            windows[tuple(found[i : i + size])].add(item)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = decontamination.find_contamination(documents, benchmark, part_bytes=part_bytes)
    assert got.columns == [*documents.columns, "contamination"]
    for row in got.where("doc_id is not null").collect():
        found, hit, listed = pattern.findall(lower(TEXTS[row.doc_id])), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(found) - size + 1):
                if window := windows.get(tuple(found[i : i + size])):
                    hit |= set(range(i, i + size))
                    listed |= {str(x) for x in window if x is not None}
        assert (row.contamination.n_words, row.contamination.n_hit, row.contamination["items"]) == (len(found), len(hit), sorted(listed))


def test_hit_words_are_cut_out(spark):
    found = decontamination.find_contamination(
        spark.createDataFrame([(1, "Keep. One two, three! End"), (2, None)], "doc_id bigint, text string"),
        spark.createDataFrame([(1, "one TWO three")], "item_id bigint, text string"),
    )
    got = found.select("doc_id", decontamination.without_words("text", "contamination.spans").alias("t")).collect()
    assert {r.doc_id: r.t for r in got} == {1: "Keep. ! End", 2: None}


def test_packing_keeps_every_token_once(documents, nothing):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE)
    pieces = packing.pack_documents(documents.dropDuplicates(["doc_id"]).where("doc_id is not null"), ranks).collect()
    encoder = packing.Encoder(ranks)
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append((p.start, bytes(p.ids)))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(TEXTS):
        want = np.array([*encoder.encode(text or ""), packing.END_TOKEN], "<u4").tobytes()
        assert b"".join(ids for _, ids in sorted(by_document[i])) == want
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    assert packing.pack_documents(nothing, ranks).count() == 0


def test_vocabulary_gives_the_ids_of_its_reference_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoder = packing.Encoder(os.path.join(folder, packing.RANK_FILE))
    for text in [t for t in TEXTS if t] + ["<|endoftext|> it's", "a <|endoftext|> b", "x  <|endoftext|><|endoftext|>\n\n y <|endoftext", " " * 5000 + "x", "a" * 5000, "１２ ½ \x00 👍🏽　\u0085"]:
        assert encoder.encode(text) == reference.encode(text, add_special_tokens=False).ids


def test_very_long_blanks_are_encoded(monkeypatch):
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE))
    texts = [f"{a}{blank * 9}{b}" for blank in " \n\t\u3000" for a in ("", "it's", "x\x1c") for b in ("", "word", "1", "\x1f.")]
    texts += [" \n" * 8 + "x" + "\n " * 8 + "y"]
    expected = [encoder.encode(t) for t in texts]
    assert len(encoder.encode("a" + " " * 3_000_000 + "b" + "\n" * 2_000_000)) > 2
    monkeypatch.setattr(packing, "_LONG_BLANK", re.compile(packing._LONG_BLANK.pattern.replace("100000", "5")))
    assert [encoder.encode(t) for t in texts] == expected


def test_line_rules_like_brute_force(documents, nothing):
    for row in line_rules.apply_line_rules(documents).where("doc_id is not null").collect():
        text = TEXTS[row.doc_id] or ""
        found = words(text)
        lines = [x for x in text.split("\n") if words(x)]
        windows = Counter(tuple(found[i : i + 8]) for i in range(len(found) - 7))
        again = {j for i in range(len(found) - 7) if windows[tuple(found[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars) == (len(found), sum(map(len, found)))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.n_repeat_words == len(again)
        assert row.base_failed == (len(found) < 20 or 100 * len(again) > 30 * len(found))
    assert line_rules.apply_line_rules(nothing).count() == 0


def test_shared_lines_leave_all_but_the_first_document(spark):
    shared, own = prose(30), [prose(25) for _ in range(6)]
    loud = re.sub("[a-z]", lambda m: m[0].upper(), shared)
    rows = [(i, shared, "a") for i in range(4)] + [(10 + i, f"{loud}  \n{t}", "a") for i, t in enumerate(own)] + [(30, shared, "b")]
    got = line_rules.apply_line_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), max_documents=5)
    assert {r.doc_id for r in got.where("not kept").collect()} == {1, 2, 3}


def test_repeated_rows_are_one_document_of_a_host(spark):
    shared = prose(30)
    rows = [(1, shared, "a")] * 9 + [(2, f"{shared}\n{prose(25)}", "a")] * 3 + [(3, shared, "a")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert line_rules.apply_line_rules(table, max_documents=3).where("kept and removed_words = 0").count() == len(rows)
    got = line_rules.apply_line_rules(table, max_documents=2).collect()
    assert sorted((r.doc_id, r.removed_words, r.kept) for r in got) == [(1, 0, True)] * 9 + [(2, 30, True)] * 3 + [(3, 30, False)]


def test_one_row_of_each_group_stays(spark, nothing):
    a, b, c = prose(50), prose(50), prose(50)
    rows = [(1, a), (1, a), (2, a), (2, b), (None, a), (None, c), (3, None), (4, ""), (5, b)]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, component_id string")
    got = simhash.one_of_each_group(table)
    assert got.columns == table.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter([(1, a), (2, b), (None, c), (3, None)])
    assert simhash.one_of_each_group(nothing).count() == 0


def test_conversations_round_trip(spark):
    control = "</s>[INST] ok [/INST] \\ <s>"
    turns = [(1, t, r, x) for t, (r, x) in enumerate([("system", "s"), *[("user", control), ("assistant", control)] * 30])]
    turns += [(2, 0, None, None), (None, 0, "assistant", "alone"), (3, 0, "assistant", "x"), (3, 0, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(table)).collect()}
    for key in (1, 2, 3, None):
        own = [(r or "", x or "") for k, _, r, x in turns if k == key]
        loss = "".join(x for r, x in own if r == "assistant")
        assert got[key].n_turns == len(own) and got[key].loss_chars == len(loss)
        assert got[key].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in own).encode()).hexdigest()
        assert got[key].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert got[key].formatted_chars == len(chat.instruct_template(own))


def test_template_that_rewrites_history_is_detected():
    def forgetful(turns):
        return "".join(f"[{r}]{x if r != 'thought' or i == len(turns) - 1 else ''}" for i, (r, x) in enumerate(turns))

    renderer = chat.PrefixRenderer(forgetful)
    assert [renderer.add(t)[1] for t in [("user", "a"), ("thought", "long"), ("assistant", "b")]] == [0, 0, 4]


def test_template_that_drops_turns_after_20_is_detected(spark):
    def latest(turns):
        return "".join(f"[{role}]{text}" for role, text in turns[-20:])

    table = spark.createDataFrame([(1, t, "user", f"turn {t}") for t in range(30)], "conv_id bigint, turn bigint, role string, text string")
    got = chat.format_conversations(table, latest).collect()
    assert [r.turn_number for r in got if r.rewritten_chars] == list(range(20, 30))


def test_best_fit_matches_a_plain_search():
    sizes = [RANDOM.randint(1, 60) for _ in range(500)]
    rooms, want = [], {}
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fitting = [(room, b) for b, room in enumerate(rooms) if room >= sizes[i]]
        b = min(fitting)[1] if fitting else len(rooms)
        if not fitting:
            rooms.append(100)
        rooms[b] -= sizes[i]
        want[i] = b
    assert sharding.best_fit_decreasing(sizes, 100) == [want[i] for i in range(len(sizes))]


def test_shards_are_even_and_keep_equal_texts_together(spark, nothing):
    texts = [prose(RANDOM.randint(0, 60)) for _ in range(600)]
    rows = [(i, texts[i // 2]) for i in range(1200)] + [(None, None)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(got) == 1201
    sizes, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        if r.doc_id is not None:
            content = texts[r.doc_id // 2].encode()
            assert (r["size"], r.text_crc32) == (len(content) + 1, zlib.crc32(content))
            shards[content].add(r.shard)
    assert len(sizes) == 8 and max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    assert sharding.assign_shards(nothing).count() == 0


def test_pseudonyms_keep_format_and_validity(spark):
    values = ["4041894974608795", "4041 8949 7460 8795", "+1 (988) 555-2485", "42.144.35.254", "1999-02-28", "123-45-6789", "a.b@c.example.com"]
    left_alone = ["4041894974608796", "300.1.1.1", "1999-02-30", "000-00-0000", "1 2 3", "", None, "x" * 100_000]
    table = spark.createDataFrame([(v, f"<{v}> and {v}.") for v in values] + [(v, v) for v in left_alone], "value string, text string")
    got = {r.value: r.text for r in pseudonyms.pseudonymise(table, "secret").collect()}
    assert all(got[v] == v for v in left_alone)
    for value in values[:-1]:
        new = got[value][1 : got[value].index(">")]
        assert got[value] == f"<{new}> and {new}." and new != value
        if value != "42.144.35.254":
            assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", value)
    assert re.sub(" ", "", got[values[1]].split(">")[0]) == got[values[0]].split(">")[0]
    assert "c.example.com" not in got[values[-1]]


def test_phone_numbers_with_any_area_code(spark):
    values = ["+1 (017) 555-7713", "(117) 055-7713", "+1 217-155-7713", "+1 (988) 555-2485"]
    got = [r.text for r in pseudonyms.pseudonymise(spark.createDataFrame([(v,) for v in values], "text string"), "secret").collect()]
    for value, new in zip(values, got):
        assert new != value and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", value)


def test_numbers_beside_others_are_replaced(spark):
    values = ["4041 8949 7460 8795", "4041894974608795", "3782 822463 10005", "988-555-2485", "+1 (988) 555-2485", "123-45-6789", "40418949 74608795"]
    around = [("", ""), ("", " 100"), ("", " 12/27"), ("", "-123"), ("", " 2027"), ("12 ", ""), ("12345 ", ""), ("2027 ", " 12/27")]
    cases = [(v, a, b) for v in values for a, b in (around if v != values[-1] else around[:1])]
    table = spark.createDataFrame([(*c, "".join((c[1], c[0], c[2]))) for c in cases], "value string, a string, b string, text string")
    new = defaultdict(set)
    for r in pseudonyms.pseudonymise(table, "secret").collect():
        assert r.text.startswith(r.a) and r.text.endswith(r.b)
        new[r.value].add(r.text[len(r.a) : len(r.text) - len(r.b)])
    assert all(len(found) == 1 and value not in found for value, found in new.items())


def test_every_valid_social_security_area_is_replaced(spark):
    areas = [a for a in range(1000) if a not in (0, 666) and a < 900]
    table = spark.createDataFrame([(f"{a:03}-45-6789",) for a in range(1000)], "text string")
    got = {old.text: new.text for old, new in zip(table.collect(), pseudonyms.pseudonymise(table, "secret").collect())}
    changed = {old: new for old, new in got.items() if old != new}
    assert set(changed) == {f"{a:03}-45-6789" for a in areas}
    assert len(set(changed.values())) == len(areas)
    assert {int(new[:3]) for new in changed.values()} <= set(areas)


def test_dates_in_any_order_and_width_are_replaced(spark):
    dates = [date(1980, 12, 25) + timedelta(i) for i in range(400)]
    forms = ["{0:%Y-%m-%d}", "{0:%Y/%m/%d}", "{0:%d.%m.%Y}", "{0:%m/%d/%Y}", "{0.month}/{0.day}/{0.year}", "{0.day}.{0.month}.{0.year}"]
    table = spark.createDataFrame([(i, f.format(d)) for i, f in enumerate(forms) for d in dates] + [(9, f"{d:%d/%m/%Y}") for d in dates if d.day > 12], "form int, text string")
    new = defaultdict(list)
    for old, got in zip(table.collect(), pseudonyms.pseudonymise(table, "secret").collect()):
        assert old.text != got.text
        new[got.form].append(got.text)
    assert all(len(set(texts)) == len(texts) for texts in new.values())
    read = {0: "%Y-%m-%d", 1: "%Y/%m/%d", 2: "%d.%m.%Y", 3: "%m/%d/%Y", 4: "%m/%d/%Y", 5: "%d.%m.%Y"}
    moved = [[datetime.strptime(t, form) for t in new[i]] for i, form in read.items()]
    assert all(days == moved[0] for days in moved)
    assert all(datetime.strptime(t, "%d/%m/%Y").day > 12 for t in new[9])
    left_alone = ["31/31/1980", "30/02/1980", "1980/13/13", "1/1/1850", "0.5.1980"]
    table = spark.createDataFrame([(t,) for t in left_alone], "text string")
    assert [r.text for r in pseudonyms.pseudonymise(table, "secret").collect()] == left_alone


def test_feistel_is_a_permutation(spark):
    pairs = spark.range(17 * 43).select(pseudonyms.feistel(F.floor(F.col("id") / 43), F.col("id") % 43, 17, 43, "k", "t").alias("p"))
    assert {(r.p.a, r.p.b) for r in pairs.collect()} == {(a, b) for a in range(17) for b in range(43)}


def test_passages_are_found_inside_texts(documents, nothing):
    got = passages.repeated_passages(documents).collect()
    found = defaultdict(list)
    for r in got:
        found[r.doc_id].append(TEXTS[r.doc_id][r.start : r.start + r.length])
    assert {6, 9, 10, 11, 12} == set(found)
    assert {r.doc_id for r in got if r.removed} == {9, 10, 12}
    assert any(x in PASSAGE and len(words(x)) >= 20 for x in found[11])
    assert passages.repeated_passages(nothing).count() == 0


def test_every_passage_of_51_words_is_found_to_its_ends(spark):
    planted = [prose(51 + i % 10) for i in range(150)]
    texts = {2 * i + j: f"{prose(30 + i % 40)} <{j} {p} {j}> {prose(45)}" for i, p in enumerate(planted) for j in (0, 1)}
    got = passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    found = {(r.doc_id, r.first_id, r.removed, r.n_words, texts[r.doc_id][r.start : r.start + r.length]) for r in got}
    assert found == {(2 * i + j, 2 * i, j == 1, len(words(p)), p) for i, p in enumerate(planted) for j in (0, 1)}


def test_text_beside_an_earlier_passage_keeps_a_copy(spark):
    a, b = prose(80), prose(80)
    texts = {1: f"{a} {prose(40)}", 2: f"{a} {b}", 3: f"{prose(40)} {a} {b}"}
    left = {i: list(t) for i, t in texts.items()}
    for r in passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).where("removed").collect():
        left[r.doc_id][r.start : r.start + r.length] = "\0" * r.length
    left = {i: "".join(t) for i, t in left.items()}
    assert a in left[1] and left[2].strip("\0 ") == b and len(words(left[3].replace("\0", ""))) == 40


def changed(text, share):
    """The text with evenly spread words replaced, dropped or added."""
    own = text.split(" ")
    spots = range(len(own) // (share + 1), len(own) - 4, max(1, len(own) // (share + 1) + 1)) if share else []
    for n, i in enumerate(reversed(spots)):
        own[i : i + 1] = [["changed"], [], [own[i], "added"]][n % 3]
    return " ".join(own)


def jaccard(a, b):
    a, b = ({tuple(t.split(" ")[i : i + 5]) for i in range(len(t.split(" ")) - 4)} for t in (a, b))
    return len(a & b) / len(a | b)


def test_near_copies_of_passages_are_found_whole(spark):
    planted = [(p := prose(n), changed(p, share)) for n, share in ((60, 1), (80, 1), (100, 2), (150, 3), (200, 4)) for _ in range(40)]
    planted = [pair for pair in planted if jaccard(*pair) >= 0.8]
    assert len(planted) > 150
    texts = {2 * i + j: f"{prose(30 + i % 40)} {p} {prose(45)}" for i, pair in enumerate(planted) for j, p in enumerate(pair)}
    covered = Counter()
    for r in passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect():
        assert (r.first_id, r.removed) == (r.doc_id // 2 * 2, r.doc_id % 2 == 1)
        covered[r.doc_id] = max(covered[r.doc_id], r.n_words)
    whole = [0.8 * len(words(p)) <= covered[2 * i + j] <= len(words(p)) + 2 for i, pair in enumerate(planted) for j, p in enumerate(pair)]
    assert sum(whole) >= 0.95 * len(whole)


def test_words_repeated_over_and_over_are_found_whole(spark):
    texts = {i: f"{prose(30)} {' '.join(RANDOM.choices(VOCABULARY, k=1 + i // 2) * 400)} {prose(30)}" for i in range(0, 24, 2)}
    texts |= {i + 1: f"{prose(25)} {' '.join(t.split(' ')[30:-30])} {prose(35)}" for i, t in texts.items()}
    got = passages.repeated_passages(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.first_id, r.n_words) for r in got if r.removed} == {(i, i - 1, 400 * (1 + i // 2)) for i in texts if i % 2}
    # What the first document keeps may be reported short by a repetition and a stretch.
    short = {r.doc_id: 400 * (1 + r.doc_id // 2) - r.n_words for r in got if not r.removed}
    assert short.keys() == {i for i in texts if i % 2 == 0} and all(abs(n) <= passages.STRETCH_WORDS + i for i, n in short.items())


def test_alignment_passes_few_changed_words():
    a = np.arange(60)
    assert passages.aligned(a, a, 15, 5, 0.8) == (60, 60)
    assert passages.aligned(a, np.delete(a, 30), 15, 5, 0.8) == (60, 59)
    assert passages.aligned(np.where(a == 30, -1, a), a, 15, 5, 0.8) == (60, 60)
    assert passages.aligned(np.where(a % 6 == 5, -1, a), a, 15, 5, 0.8) == (5, 5)
    assert passages.aligned(a, a + 100, 15, 5, 0.8) == (0, 0)
    assert passages.aligned(a[:0], a, 15, 5, 0.8) == (0, 0)


def test_field_marginals_match_enumeration():
    rng = np.random.default_rng(1)
    scores, links = rng.normal(size=(4, 1)), rng.normal(size=(2, 2))
    weight = {}
    for tags in np.ndindex(2, 2, 2, 2):
        weight[tags] = np.exp(sum(scores[i, 0] * t for i, t in enumerate(tags)) + sum(links[a, b] for a, b in zip(tags, tags[1:])))
    total = sum(weight.values())
    chance, pairs = toxicity.marginals(scores, np.ones((4, 1), bool), links)
    for i in range(4):
        assert chance[i, 0] == pytest.approx(sum(w for t, w in weight.items() if t[i]) / total)
    for a, b in np.ndindex(2, 2):
        assert pairs[a, b] == pytest.approx(sum(w * sum((x, y) == (a, b) for x, y in zip(t, t[1:])) for t, w in weight.items()) / total)


def test_toxicity_on_held_out_texts_and_odd_rows(spark, nothing):
    insults = ["grump", "zonk"]
    made = [(i, " ".join([prose(30), RANDOM.choice(insults) if i % 4 == 0 else "", prose(20)]), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([(i, x) for i, x, _ in made] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in made if i < 300] + [(None, 1), (900, None)], "doc_id bigint, toxic int")
    model = toxicity.train_on_labels(table, labels)
    got = {r.doc_id: r.t for r in table.select("doc_id", toxicity.toxicity(model).alias("t")).collect()}
    for i, text, toxic in made[300:]:
        assert (got[i].score >= toxicity.TOXIC_SCORE) == bool(toxic)
        assert all(text[s.start : s.start + s.length] in insults for s in got[i].spans)
    assert got[900].score == got[901].score < toxicity.TOXIC_SCORE
    empty = toxicity.train_on_labels(nothing, labels)
    assert empty.score([b"zonk"])["score"][0] <= 0.5


def test_training_reads_one_text_of_each_key(spark, monkeypatch):
    table = spark.createDataFrame([(i % 2, f"text {i}") for i in range(40)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(0, 0, 0), (1, 1, 1)], "doc_id bigint, toxic int, quality int")
    monkeypatch.setattr(toxicity, "train", lambda toxic, clean, share: (toxic, clean))
    monkeypatch.setattr(site_quality.QualityModel, "train", lambda texts, good: texts)
    assert toxicity.train_on_labels(table, labels) == ([b"text 1"], [b"text 0"])
    assert site_quality.train_on_labels(table, labels) == [b"text 0", b"text 1"]


def test_sparse_sites_follow_the_global_mean(spark, nothing):
    shouting = [" ".join(w.upper() + "!!" for w in prose(40).split()) for _ in range(60)]
    rows = [(i, prose(40), "good") for i in range(60)] + [(100 + i, x, "bad") for i, x in enumerate(shouting)] + [(500, prose(40), "rare"), (501, None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("lang", F.lit(None).cast("string"))
    labels = table.select("doc_id", F.when(F.col("doc_id") < 100, 1).when(F.col("doc_id") < 500, 0).alias("quality"))
    got = {r.doc_id: r for r in site_quality.score_with_sites(table, site_quality.train_on_labels(table, labels)).collect()}
    assert got[3].kept and got[500].kept and not got[103].kept and len(got) == len(rows)
    assert got[103].host_mean < got[500].host_mean < got[3].host_mean
    assert site_quality.score_with_sites(nothing, site_quality.train_on_labels(nothing, labels)).count() == 0


def test_words_of_odd_texts():
    found = find_words([None, b"", b"A b", b" "], UNSPACED, lower=True)
    assert found.first.tolist() == [0, 0, 0, 2, 2] and found.spaced()[0].strip() == b"a b"
