"""Corpus operators against brute force, on small texts made up for the tests."""

import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.llm import (
    chat,
    components,
    decontamination,
    main_text,
    near_duplicates,
    packing,
    pii,
    quality,
    repeats,
    url_reputation,
    warc,
)
from tidemark.llm.labelled_pages import labelled_pages

ODD = [None, "", " \t\n", "one", "one", "two words", "x" * 100_000, "é ü\u00a0ß\u2003中", "A\x1cb \r\n c"]


def made_up_texts(seed=1):
    """Odd texts, copies, a large group of near copies and a shared passage."""
    r = random.Random(seed)
    vocabulary = ["".join(r.choices("abcdefgh", k=r.randint(1, 5))) for _ in range(300)]

    def words(n):
        return r.choices(vocabulary, k=n)

    base, passage, texts = words(120), words(40), list(ODD)
    for _ in range(150):
        copy = list(base)
        for _ in range(r.randint(0, 5)):
            copy[r.randrange(len(copy))] = r.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [" ".join(words(r.randint(5, 60)) + passage + words(30)) for _ in range(40)]
    for n in (4, 5, 6, 7, 9, 12, 20, 60, 700):
        text = words(n)
        texts += [" ".join(text), " ".join(text), " ".join(text[:-1]), " ".join(text + words(1)).upper()]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a", 1) for i, t in enumerate(made_up_texts())]
    # Extra columns that are named like the operators' own.
    return spark.createDataFrame(rows, "doc_id long, text string, quality string, n long").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def ascii_words(text):
    return (text or "").encode().split()


def test_near_duplicate_groups_equal_brute_force(docs, empty):
    texts, sets = {r.doc_id: r.text for r in docs.collect()}, {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in range(a):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100 + i, 100) for i in range(1, 30)] + [(7, 7)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.component) for r in got} == {(i, 0) for i in range(41)} | {(100 + i, 100) for i in range(30)}


def test_repeats_equal_brute_force(docs, empty):
    seen, expected = set(), {}
    for row in sorted(docs.collect()):
        words, covered = ascii_words(row.text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                covered.update(range(i, i + 20))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in covered).decode()
        expected[row.doc_id] = (len(words), len(covered), kept)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.remove_repeats(docs).collect()}
    assert got == expected
    assert repeats.remove_repeats(empty).count() == 0


def test_quality_measures_equal_brute_force(docs, empty):
    for r in quality.judge_documents(docs).collect():
        words = [w.decode() for w in ascii_words(r.row.text)]
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert q.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert quality.clean_documents(docs).columns == docs.columns
    assert quality.clean_documents(empty).count() == 0


def test_lines_without_running_text_are_removed(spark):
    r = random.Random(2)
    lines = [" ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(15)).capitalize() + "." for _ in range(8)]
    story = "\n".join(lines)
    rows = [(1, story + "\nHome | News | Sport | Contact\nCopyright 2020 Nobody"), (2, ("$$$ *** ### " * 9 + story[:60] + "\n") * 3)]
    kept = quality.clean_documents(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert [(r.doc_id, r.text) for r in kept] == [(1, story)]


def test_packing_fills_every_sequence_without_gaps(docs, empty):
    from tokenizers import Tokenizer

    file = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    packed = packing.pack_documents(docs, file, capacity=64).collect()
    found = defaultdict(list)
    for row in packed:
        assert len(row.input_ids) == 4 * sum(row.lengths) <= 4 * 64
        at = 0
        for doc_id, n in zip(row.doc_ids, row.lengths):
            found[doc_id].append(struct.unpack(f"<{n}I", row.input_ids[4 * at : 4 * (at + n)]))
            at += n
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        first = len(ids) % 64 or 64
        cuts = [tuple(ids[:first]), *(tuple(ids[i : i + 64]) for i in range(first, len(ids), 64))]
        assert sorted(found[row.doc_id]) == sorted(cuts)
    assert packing.pack_documents(empty, file).count() == 0


def test_placed_pieces_hold_the_tokenizer_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    r = random.Random(4)
    texts = [None, "", "a<|endoftext|> b <|endoftext|>", "<|endoftext", *(" ".join(r.choices("abcdefgh", k=n)) for n in (700, 2047, 2048, 5000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected, tokens = {}, 0
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        tokens += len(ids)
        first = len(ids) % 1024 or 1024
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected[i, piece] = (a, b - a, zlib.crc32(struct.pack(f"<{b - a}I", *ids[a:b])))
    rows = packing.packed_pieces(spark, str(tmp_path)).collect()
    assert {(x.doc_id, x.piece): (x.start, x.length, x.ids_crc32) for x in rows} == expected
    filled = defaultdict(list)
    for x in rows:
        filled[x.sequence_id].append((x.offset, x.length))
    for parts in filled.values():
        parts.sort()
        assert [a for a, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
    assert len(filled) == -(-tokens // 1024)


def test_repeated_documents_are_packed_as_often_as_they_come(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (None, None), (1, "d")], "doc_id int, text string")
    packed = packing.pack_documents(docs, packing.default_tokenizer(), capacity=8).collect()
    assert Counter(i for row in packed for i in row.doc_ids) == {1: 3, None: 2}
    assert sorted(sum(row.lengths) for row in packed) == [7, 8]


def test_pieces_keep_their_places_when_read_in_another_order(spark):
    rows = [(i % 50, i // 50, 5 + i % 3, bytes([i % 7])) for i in range(400)]
    schema = "doc_id int, piece int, length long, ids binary"
    placed = [
        sorted(map(tuple, packing.pack_pieces(spark.createDataFrame(order, schema), 64).collect()))
        for order in (rows, rows[::-1])
    ]
    assert placed[0] == placed[1]


def test_layouts_hold_every_piece_once():
    r = random.Random(3)
    for _ in range(300):
        capacity = r.choice([1, 7, 30, 64])
        counts = {n: r.choice([1, 2, 3, 50]) for n in r.sample(range(1, capacity + 1), r.randint(1, capacity))}
        held = Counter()
        for times, layout in packing.plan_layouts(counts, capacity):
            assert sum(n * c for n, c in layout) <= capacity
            held.update({n: times * c for n, c in layout} if len(layout) == len(dict(layout)) else {})
            if len(layout) != len(dict(layout)):
                for n, c in layout:
                    held[n] += times * c
        assert held == Counter(counts)


def test_edited_benchmark_items_are_found(spark, docs, empty):
    r = random.Random(5)
    item = ["".join(r.choices("mnopqrst", k=6)) for _ in range(40)]
    edited = [w if i % 7 else "other" for i, w in enumerate(item)]
    leaks = [(900, "Before. " + " ".join(edited).upper() + " after"), (901, " ".join(item[:8])), (902, None)]
    corpus = docs.select("doc_id", "text").union(spark.createDataFrame(leaks, "doc_id long, text string"))
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id int, text string")
    assert [(x.doc_id, x.item_id) for x in decontamination.find_leaks(corpus, items).collect()] == [(900, 1)]
    assert decontamination.find_leaks(empty, items).count() == decontamination.find_leaks(docs, items.where("false")).count() == 0


def test_every_copy_above_the_score_is_found(spark):
    """Copies with 10 to 25 % of their words edited, against aligning everything."""
    r = random.Random(6)
    vocabulary = ["".join(r.choices("mnopqrst", k=4)) for _ in range(60)]
    items = [r.choices(vocabulary, k=n) for n in (2, 3, 4, 6, 9, 14, 25, 40) for _ in range(3)]
    texts = [r.choices(vocabulary, k=80) for _ in range(20)]
    for item in items:
        for share in (0.1, 0.15, 0.2, 0.25):
            edits = [lambda w: [r.choice(vocabulary)], lambda w: [], lambda w: [w, r.choice(vocabulary)]]
            copy = [x for w in item for x in (r.choice(edits)(w) if r.random() < share else [w])]
            texts.append(r.choices(vocabulary, k=15) + copy + r.choices(vocabulary, k=15))
    # A word put in after every third one leaves few words together.
    texts.append([x for i, w in enumerate(items[-1]) for x in ([w, "new"] if i % 3 == 2 else [w])])
    expected = set()
    for i, text in enumerate(texts):
        for k, item in enumerate(items):
            plain = [decontamination.plain_words(" ".join(words)) for words in (item, text)]
            score, _ = decontamination.local_alignment(*plain)
            if score >= 0.5 * len(item) and score >= min(8, len(item)):
                expected.add((i, k, score / len(item)))
    docs, asked = (
        spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], f"{key} int, text string")
        for rows, key in ((texts, "doc_id"), (items, "item_id"))
    )
    got = [tuple(x)[:3] for x in decontamination.find_leaks(docs, asked).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_common_turns_of_phrase_are_no_leak(spark):
    asked = spark.createDataFrame([(1, "What is the name of the river that crosses Paris?")], "item_id int, text string")
    texts = ["Tell me what is the name of the shop.", "Q: what is the name of the river that crosses paris", "what's the name of the river that crosses Paris? The Seine"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert {r.doc_id for r in decontamination.find_leaks(docs, asked).collect()} == {1, 2}


def test_prose_that_opens_like_a_notice_stays(spark):
    lines = [
        "Subscribers to the theory hold that light bends.", "Terms of office lasted four years in most of the towns.",
        "Follow users around a museum and they stop at doors.", "Copyright law was written by people who printed books and wished to go on printing them.",
        *[f"Sentence number {i} tells of {word} and then of nothing else." for i, word in enumerate("ships storms whales islands sailors".split())],
    ]
    notices = ["Subscribe now!", "Follow us.", "Terms of use.", "Copyright 2020 Nobody.", "(c) Nobody, 2020."]
    docs = spark.createDataFrame([(1, "\n".join(lines + notices))], "doc_id int, text string")
    assert quality.clean_documents(docs).first().text.split("\n") == lines


def test_pseudonyms_keep_formats_and_links(spark, docs):
    # Invented personal data and credentials.
    texts = [
        "card 4111 1111 1111 1111, again 4111111111111111; not one: 4111111111111112",
        "call +1 (988) 555-2485 or 70.1.2.3 on 2001-02-28, not 2001-02-30, v 1.2.3",
        "ann.b@mail.example.com password=e3b3ed3cc8548923d6",
        None,
    ]
    out = pii.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "key").collect()
    a, b, c, d = (r.text for r in sorted(out))
    first, second = a.split(",")[0][5:], a.split("again ")[1][:16]
    assert first.replace(" ", "") == second != "4111111111111111" and a.endswith("4111111111111112")
    digits = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(second))]
    assert sum(x - 9 if x > 9 else x for x in digits) % 10 == 0
    assert "555-2485" not in b and "70.1.2.3" not in b and "2001-02-28" not in b
    assert b.startswith("call +1 (") and b.endswith("not 2001-02-30, v 1.2.3")
    assert "ann" not in c and "e3b3" not in c and "password=" in c and d is None
    assert sorted(pii.pseudonymize(docs, "key").collect(), key=str) == sorted(docs.collect(), key=str)


def test_pseudonyms_are_valid_values_of_their_kind(spark):
    # Invented card, social-security and phone numbers.
    def checked(body):
        total = sum(sum(divmod(int(x) * (2 - i % 2), 10)) for i, x in enumerate(reversed(body)))
        return body + str(-total % 10)

    r = random.Random(8)
    cards = {checked(r.choice(["4", "51", "37", "62"]) + "".join(r.choices("0123456789", k=13)))[:16] for _ in range(300)}
    cards = {c for c in cards if sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(c))) % 10 == 0}
    social = {f"{r.choice([1, 665, 667, 899, r.randint(1, 665)]):03}-{r.randint(1, 99):02}-{r.randint(1, 9999):04}" for _ in range(300)}
    phones = {f"({r.randint(200, 999)}) {r.randint(200, 999)}-{r.randint(0, 9999):04}" for _ in range(300)}
    for kind, values in (("card", cards), ("social", social), ("phone", phones)):
        frame = spark.createDataFrame([(v,) for v in sorted(values)], "text string")
        pattern = re.compile(pii.PATTERNS[kind].replace("(?i:", "(?:"))
        new = [x.text for x in pii.pseudonymize(frame, "key").collect()]
        assert len(set(new)) == len(values) and all(pattern.fullmatch(x) for x in new)
        assert len(values & set(new)) < 5
        again = {x.text for x in pii.pseudonymize(spark.createDataFrame([(v,) for v in new], "text string"), "key").collect()}
        assert len(again & set(new)) < 5, "a pseudonym is itself recognised"


def test_cards_beside_other_numbers_are_replaced(spark):
    # Invented card numbers, codes and dates.
    card, spaced = "4111111111111111", "4111 1111 1111 1111"
    texts = [
        f"{spaced} 12/27", f"{card} 123", f"room 25 {card}", f"2345 6789 {spaced}", f"{spaced} 5500-0000-0000-0004 7",
        f"{spaced} 1.5", f"25 3782 822463 10005 1234", "41111111 11111111 12345", f"{card} 2001-02-28", f"{card} 12@mail.example.com",
    ]
    secrets = ["1111 1111", "11111111", "0000-0000", "822463", "2001-02-28", "12@mail"]
    numbers = ["2001 2002 2003 2004 2005 2006 2008", "4111111111111112 123", "3." + "14159" * 2000, "77 " * 2000]
    frame = spark.createDataFrame(list(enumerate(texts + numbers)), "doc_id int, text string")
    got = [r.text for r in sorted(pii.pseudonymize(frame, "key").collect())]
    assert [t for t in got[: len(texts)] if any(s in t for s in secrets)] == []
    assert got[len(texts) :] == numbers
    assert got[0].endswith(" 12/27") and got[1].endswith(" 123") and got[2].startswith("room 25 ")
    assert got[0][:19].replace(" ", "") == got[1][:16] == got[2][8:]


def test_archives_round_trip_in_small_ranges(spark, tmp_path):
    long = "<p>" + "word " * 400 + "</p>"
    noise = "\x1f\x8b\x08 not a record " * 90
    pages = [(1, "http://a.b/", long), (2, None, long), (3, "http://c", None), (4, "x y", "short"), (5, "", "short"), (6, "u", noise)]
    written = warc.write_archives(spark.createDataFrame(pages, "page_id int, url string, html string"), f"file://{tmp_path}")
    got = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(written, split_bytes=97).collect()}
    assert got[1].record_type == "revisit" and got[1].refers_to.endswith(":2") and got[1].payload is None
    assert got[1].payload_bytes == len(long) and got[1].payload_digest == got[2].payload_digest
    assert {i: got[i].payload.decode() for i in range(2, 7)} == {2: long, 3: "", 4: "short", 5: "short", 6: noise}


def test_snapshots_of_longer_conversations_are_dropped(spark):
    # Invented chat turns.
    told = ["hi", "hello", "how?", "so."]
    turns = [(c, i, "user" if i % 2 == 0 else "assistant", told[i]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for i in range(n)]
    turns += [(5, 0, "user", "hi"), (5, 1, None, None), (6, 0, "user", "hello"), (6, 0, "user", "hello")]
    rows = chat.chat_texts(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    assert {r.conv_id: r.n_turns for r in rows} == {2: 4, 5: 2, 6: 1}


def test_url_rules_and_reputation(spark):
    urls = ["HTTP://EXAMPLE.org/es/1?q", "x://sub.example.org/en/12", "x://anorg/", "x://bad.net/a", "x://good.net/a#b", None, "none"]
    pages = spark.createDataFrame(list(enumerate(urls * 30)), "page_id int, url string")
    bad = spark.createDataFrame([(i, int(i % 7 == 3)) for i in range(210)], "page_id int, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, bad).where("page_id < 7").collect()}
    assert got == {
        0: ("example.org", "/es/1", "example.org/es/", "block"),
        1: ("sub.example.org", "/en/12", "example.org/en/1", "block"),
        2: ("anorg", "/", None, "allow"),
        3: ("bad.net", "/a", None, "block"),
        4: ("good.net", "/a", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
    }


def test_hosts_without_labels_are_judged_by_their_domain(spark):
    urls = [*["http://a.bad.net/"] * 200, *["http://a.good.net/"] * 400, "http://new.bad.net/", "http://new.good.net/", "http://other.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    outcomes = spark.createDataFrame([(i, int(i < 200)) for i in range(600)], "page_id int, bad int")
    got = {r.host: r.verdict for r in url_reputation.judge_urls(pages, outcomes).collect()}
    assert got == {"a.bad.net": "block", "a.good.net": "allow", "new.bad.net": "block", "new.good.net": "allow", "other.net": "allow"}
    assert url_reputation.judge_urls(pages, outcomes.where("false")).where("verdict = 'block'").count() == 0


def test_prior_strength_follows_the_spread_of_rates(spark):
    r = random.Random(9)
    for strength in (3, 30):
        rates = [r.betavariate(0.3 * strength, 0.7 * strength) for _ in range(3000)]
        rows = [(i, 40, sum(r.random() < p for _ in range(40))) for i, p in enumerate(rates)]
        fitted = url_reputation.fitted_prior(spark.createDataFrame(rows, "i int, pages long, bad_pages long"), F.lit(0))
        assert 0.8 * strength < fitted < 1.25 * strength


def test_suffixes_of_several_labels(spark, tmp_path):
    (tmp_path / "suffixes").write_text("// comment\n\ncom\ncom.cn\n*.ck\n!www.ck\nk12.ca.us\n")
    suffixes = url_reputation.read_suffixes(f"{tmp_path}/suffixes")
    hosts = spark.createDataFrame([("a.b.com.cn",), ("x.y.com",), ("s.k12.ca.us",), ("com",)], "host string")
    tails = [url_reputation.host_tail(F.col("host"), more, suffixes) for more in (0, 1)]
    assert [tuple(x) for x in hosts.select(*tails).collect()] == [("com.cn", "b.com.cn"), ("com", "y.com"), ("k12.ca.us", "s.k12.ca.us"), ("com", "com")]


def test_pages_have_the_labels_of_the_documents_they_show(spark, tmp_path):
    ends = ["", "/", ".html", "?page=2", "#top"]
    pages = [(i, f"http://{'bad' if i < 50 else 'good'}.net/en/{199 - i}{ends[i % 5]}") for i in range(200)]
    labels = [(i, 1, int(i >= 150)) for i in range(200)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {(r.host, r.verdict) for r in url_reputation.url_verdicts(spark, str(tmp_path)).collect()}
    assert got == {("bad.net", "block"), ("good.net", "allow")}


def test_main_text_model_on_unseen_pages(spark):
    model, right, total = main_text.default_model(), 0, 0
    for page in labelled_pages(200, seed=77):
        blocks = main_text.page_blocks(page)
        right += sum(b.main == label for b, label in zip(blocks, model.decode(blocks)))
        total += len(blocks)
    assert right > 0.97 * total
    html = "<nav><a href=/>Home</a></nav><article><h1>T &amp; U</h1><p>A long\n first   sentence, with words.<p>Next one.</article><footer>&copy; x</footer>"
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "<p")], "page_id int, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got[1] == "T & U\nA long first sentence, with words.\nNext one." and got[2] == ""
