"""Text operators against brute force, on small made-up rows that include odd ones."""

from __future__ import annotations

import glob
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ordersight.llm import (decontamination, language_model, line_quality, near_duplicates, packing, secret_scan,
                            token_counts, token_ids, toxicity, training_order, web_archive)
from ordersight.llm.components import connected_components
from ordersight.session import run_folder

SCHEMA = "doc_id long, text string, source string, n_chars long, word string, length int, key string"
PIECES = ["a", "B", "é", " ", "  ", "\n", "\t", " ", " ", "'s", "1", "22", "!", "<|endoftext|>", "the", "\r\n",
          "\x85", "日本", "\x1c", "#", "a b ", "|", "the a "]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def random_texts(n: int, size: int = 40, seed: int = 0) -> list[str]:
    """Made-up strings of letters, symbols and all kinds of white space."""
    draw = random.Random(seed)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, size))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return [None, "", "\n", "x" * 3000, *random_texts(60), *random_texts(2, 4000, seed=1)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with null, empty and very long texts, a repeated row, a null id and clashing columns."""
    rows = [(i, t, "src", len(t or ""), "w", 1, "k") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, "of no id", None, None, None, None, None)], SCHEMA)


def split(text: str | None, lower: bool = False) -> list[str]:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def test_chunked_encoding_equals_the_tokenizer(tokenizer):
    texts, plain = random_texts(3000, seed=2), token_ids.load_tokenizer(tokenizer)
    ids, bounds = token_ids.encoder(tokenizer).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids


def test_overlapping_chunks_count_like_one(tokenizer):
    plain = token_ids.load_tokenizer(tokenizer)
    for chunk in (30, 100, 300):
        for text in [*random_texts(40, 500, seed=chunk), "x" * 2000]:
            expected = len(plain.encode(text, add_special_tokens=False).ids)
            assert token_counts.count_long_text(plain, text, chunk, 8) == expected


def test_long_texts_without_white_space(tokenizer):
    """Counts equal the tokenizer's, and the characters encoded grow with the text, not its square."""
    plain, draw = token_ids.load_tokenizer(tokenizer), random.Random(5)

    class Counting:
        read = 0

        def encode(self, text, **options):
            self.read += len(text)
            return plain.encode(text, **options)

        def get_added_tokens_decoder(self):
            return plain.get_added_tokens_decoder()

    letters = ["日本語の文章", "abcdefghijklmnopqrstuvwxyz", "abAB01+/", "a", "'s'll\"", "0123456789", "é!?ß<|endoftext|>", "ab"]
    for kind in letters:
        text, tokens = "".join(draw.choice(kind) for _ in range(20_000)), Counting()
        assert token_counts.count_long_text(tokens, text, 500, 30) == len(plain.encode(text, add_special_tokens=False).ids), kind
        assert tokens.read < 12 * len(text), kind


def test_token_counts(docs, texts, tokenizer):
    plain = token_ids.load_tokenizer(tokenizer)
    rows = token_counts.token_counts(docs, tokenizer, limit=100, chunk=500).collect()
    assert len(rows) == docs.count()
    for row in rows:
        if row.doc_id is not None:
            text = texts[row.doc_id] or ""
            n = len(plain.encode(text, add_special_tokens=False).ids)
            assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 100)


def test_packing_uses_every_token_once(docs, texts, tokenizer):
    plain = token_ids.load_tokenizer(tokenizer)
    rows = packing.pack(docs, tokenizer, capacity=64).toPandas()
    for doc_id, own in rows[rows.doc_id.notna() & (rows.doc_id != 7)].groupby("doc_id"):
        ids = np.array([*plain.encode(texts[int(doc_id)] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = own.sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 64).all()
        for row in own.itertuples():
            assert row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes())
    rows = rows.sort_values(["sequence_id", "offset"])
    used = rows.groupby("sequence_id").length
    assert used.sum().max() <= 64 and (used.cumsum() - rows.length == rows.offset).all()
    assert used.ngroups <= math.ceil(rows.length.sum() / 64) * 1.05 + 1


def test_training_order_is_a_permutation(spark, docs, tokenizer):
    for n in (1, 2, 5, 1000):
        assert sorted(training_order.permute(np.arange(n), n, 3)) == list(range(n))
    path = run_folder(spark, "order")
    training_order.write_training_order(docs, tokenizer, path, key=1, length=32, per_shard=8)
    rows = training_order.read_training_order(spark, path, tokenizer, 0, 32, 8).toPandas()
    assert sorted(rows.slot) == list(range(len(rows))) and set(map(len, rows.tokens)) == {64}
    plain = token_ids.load_tokenizer(tokenizer)
    tokens = sum(len(plain.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert rows.n_tokens.sum() == tokens
    assert training_order.read_training_order(spark, path, tokenizer, 11, 32, 8).count() == len(rows) - 11
    # Every record lies at its byte offset, in the place that the permutation gives it.
    parts = training_order.token_sequences(docs, tokenizer, 32).orderBy("part", "place").collect()
    step, places = training_order.stride(plain, 32), training_order.permute(np.arange(len(parts)), len(parts), 1)
    for slot, part in zip(places.tolist(), parts):
        [shard] = glob.glob(f"{path}/shard={slot // 8}/*.txt")
        with open(shard, "rb") as file:
            file.seek(slot % 8 * step)
            assert file.read(step) == bytes(part.record) + b"\n"
    ids = np.concatenate([np.frombuffer(part.record, "<u2", offset=4)[:int.from_bytes(part.record[:4], "little")] for part in parts])
    expected = [[*plain.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()]
    assert Counter(ids.tolist()) == Counter(i for own in expected for i in own)


def test_only_a_group_of_shards_is_shuffled_at_a_time(spark, docs, tokenizer, monkeypatch):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {x for x in files.split("\n") if x.endswith(".data")}

    def text(self, folder, **options):
        write(self, folder, **options)
        written.append((len(glob.glob(f"{folder}/shard=*")), os.path.exists(f"{folder}/_SUCCESS")))

    write, written, before = DataFrameWriter.text, [], shuffled()
    monkeypatch.setattr(DataFrameWriter, "text", text)
    path = run_folder(spark, "order")
    training_order.write_training_order(docs, tokenizer, path, length=32, per_shard=8)
    shards, groups = written[-1][0], training_order.SHARD_GROUPS
    group = math.ceil(shards / groups)
    assert shards > groups and written == [(min(n, shards), n >= shards) for n in range(group, shards + group, group)]
    # Spark deletes the files in the background. Those of the count of sequences, which are tiny, may stay.
    size = sum(map(os.path.getsize, glob.glob(f"{path}/shard=*/*.txt")))
    for _ in range(100):
        left = sum(os.path.getsize(x) for x in shuffled() - before if os.path.exists(x))
        if left < size / 20:
            break
        time.sleep(0.1)
    assert left < size / 20


def fingerprint(text: str | None) -> int:
    words = split(text, lower=True)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest(nodes: dict, linked) -> dict:
    """Smallest node reachable from each, by brute force."""
    low = {k: k for k in nodes}
    while True:
        now = {a: min(low[b] for b in nodes if a == b or linked(nodes[a], nodes[b])) for a in nodes}
        if now == low:
            return low
        low = now


@pytest.mark.parametrize("paired", [64, 1])
def test_near_duplicates(spark, docs, texts, paired, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PAIRED", paired)
    base = "the quick brown fox jumps over the lazy dog and runs far away into the deep green forest " * 12
    more = {100 + i: base + " ".join(["end"] * i) for i in range(12)}
    all_texts = {**dict(enumerate(texts)), **more}
    table = docs.select("doc_id", "text").filter("doc_id is not null").union(spark.createDataFrame([*more.items()], "doc_id long, text string"))
    marks = {k: fingerprint(v) for k, v in all_texts.items()}
    low = smallest(marks, lambda a, b: (a ^ b).bit_count() <= 2)
    rows = near_duplicates.near_duplicates(table).collect()
    assert len(rows) == table.count()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {(k, f"{marks[k]:016x}", low[k]) for k in marks}
    kept = near_duplicates.drop_near_duplicates(table).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(low.values()))


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(200, 100), (100, 300), (5, 5)]
    frame = spark.createDataFrame(links, "a long, b long").repartition(7)
    found = {r.node: r.root for r in connected_components(frame).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 200: 100, 300: 100}


def test_line_quality(docs, texts):
    for row in line_quality.quality_report(docs).filter("doc_id is not null").collect():
        text = texts[row.doc_id] or ""
        words = split(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = Counter(line for line in text.split("\n") if split(line))
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == sum(n - 1 for n in lines.values()) and row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.base_failed and row.kept)


def test_bad_lines_go_and_documents_of_bad_lines(spark):
    draw = random.Random(5)
    sentence = lambda: " ".join("".join(draw.choice("abcdeo") for _ in range(5)) for _ in range(12)) + "."
    good = "\n".join(sentence() for _ in range(8))
    menu = "Home | News | About | Contact | Help | More"
    rows = [(1, good), (2, f"{good}\n{menu}"), (3, "\n".join(f"{menu} | {i} | {i * 3}" for i in range(12))), (4, None)]
    kept = line_quality.clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text.rstrip("\n") for r in kept} == {1: good, 2: good}


def test_good_lines_with_a_symbol_or_a_notice_phrase_stay(spark):
    words = lambda n, first: " ".join(f"word{i}" for i in range(first, first + n))
    good = f"# Title\nRevenue rose 12% in May.\nIt costs $5 now.\n{words(60, 0)}"
    article = f"{words(40, 100)} the cookie policy of the site {words(40, 200)}"
    notice = "This site uses cookies to work."
    rows = [(1, good), (2, article), (3, f"{notice}\n{good}")]
    kept = line_quality.clean_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in kept} == {1: good, 2: article, 3: good}


def test_language_model(docs, texts):
    held = F.col("doc_id") % 5 == 0
    rows = language_model.score_documents(docs, held).collect()
    assert len(rows) == docs.count()
    tokens = [(r.doc_id, [*split(r.text, lower=True), None]) for r in docs.select("doc_id", "text").collect()]
    counts = Counter(w for i, own in tokens if i is None or i % 5 for w in own)
    total, whole = counts.total(), counts.total() + 0.1 * (len(counts) + 1)
    for row in rows:
        own = next(t for i, t in tokens if i == row.doc_id)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / whole) for w in own))
        assert row.score <= 0


def test_edit_search_equals_brute_force():
    draw = random.Random(4)
    letters = lambda n: "".join(draw.choice("abcd") for _ in range(n))

    def distance(item: str, text: str) -> int:
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
        return min(row)

    for _ in range(200):
        items = [letters(draw.randint(10, 40)) for _ in range(3)]
        near = list(draw.choice(items))
        for _ in range(draw.randint(0, 5)):
            near[draw.randrange(len(near))] = draw.choice("abcd")
        text = letters(50) + "".join(near) + letters(50)
        found = {i: d for i, d, _ in decontamination.ItemSearch(items, 0.1).find(text)}
        assert found == {i: d for i, x in enumerate(items) if (d := distance(x, text)) <= len(x) // 10}


def test_contaminated_documents_go(spark, docs):
    item = "Which of these planets has the largest number of moons that people have counted so far?"
    benchmark = spark.createDataFrame([(5, item), (5, item), (6, None), (7, " ")], "item_id long, text string")
    more = spark.createDataFrame([(900, f"x {item.upper()} y"), (901, item.replace("planets", "planetz")), (902, item[:40])], "doc_id long, text string")
    table = docs.select("doc_id", "text").union(more)
    found = decontamination.find_contamination(table, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(900, 5, 0), (901, 5, 1)} and len(found) == 2
    assert decontamination.drop_contaminated(table, benchmark).count() == table.count() - 2


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choice("aeioubdlmnrst") for _ in range(draw.randint(2, 8)))
    rows = []
    for i in range(600):
        own = [word() for _ in range(40)]
        if i % 4 == 0:
            own[draw.randrange(40)] = "zgrobnik"  # a made-up insult
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    table = spark.createDataFrame([*rows, (None, None, None), (1000, "", None)], "doc_id long, text string, toxic int")
    scored = toxicity.score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), F.col("doc_id") % 3 == 0).collect()
    held = [r for r in scored if r.held_out and r.doc_id < 600]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) > 0.97 * len(held)
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)


def test_archives_round_trip(spark):
    draw = random.Random(8)
    htmls = [None, "", "<p>ü\r\n\r\nWARC/1.1</p>", *("é" * draw.randint(0, 900) + str(i) for i in range(20))]
    rows = [(i, f"http://x/{i} ", h) for i, h in enumerate(htmls)] + [(50, None, htmls[2]), (51, None, htmls[9]), (51, None, htmls[9]), (9, "http://x/9 ", htmls[9])]
    pages, path = spark.createDataFrame(rows, "page_id long, url string, html string"), run_folder(spark, "archives")
    web_archive.write_archives(pages, path, segment_bytes=300)
    read = web_archive.read_archives(spark, path).collect()
    first = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", i)
    expected = Counter((i, len((h or "").encode()), web_archive.digest((h or "").encode()), None if first[h or ""] == i else first[h or ""]) for i, _, h in rows)
    assert Counter((int(r.page), r.payload_bytes, r.digest, r.refers_to and int(r.refers_to)) for r in read) == expected
    assert all(r.complete and (r.type == "revisit") == (r.refers_to is not None) for r in read)
    payloads = {(h or "").encode() for _, _, h in rows}
    assert {bytes(r.payload) for r in read if r.type == "response"} == payloads


def test_archived_ids_of_any_characters(spark):
    pages = spark.createDataFrame([(x, None, "same") for x in ("a:b", "a>b", "a b%", "é\n")], "page_id string, url string, html string")
    path = run_folder(spark, "archives")
    web_archive.write_archives(pages, path, segment_bytes=20)
    read = web_archive.read_archives(spark, path).collect()
    assert {r.page for r in read} == {"a:b", "a>b", "a b%", "é\n"} and all(r.complete for r in read)
    assert {r.refers_to for r in read} == {None, "a b%"}


def test_secrets_are_found_and_replaced(spark, docs):
    draw = random.Random(9)
    hexes = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    # Keys and card numbers are made up for the test.
    rows = [(i, f"text before token = \"{hexes(40)}\" and after, card {draw.randrange(10**15, 10**16)} end") for i in range(200, 260)]
    table = docs.select("doc_id", "text", "n_chars").union(spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long"))
    found = secret_scan.scan_secrets(table).filter("doc_id >= 200").collect()
    assert len(found) == 120 and all(r.is_secret == (len(r.secret) == 40) for r in found)
    clean = {r.doc_id: r for r in secret_scan.redact_secrets(table).filter("doc_id >= 200").collect()}
    for i, text in rows:
        assert clean[i].text == re.sub("[0-9a-f]{40}", "[SECRET]", text) and clean[i].n_chars == len(clean[i].text)
    assert secret_scan.redact_secrets(table).count() == table.count()


def test_secret_features_measure_each_transition(spark):
    # The candidate is made up for the test.
    found = spark.createDataFrame([("aB1c2-testDE9", "x = ", "", "docs/a")], "secret string, before string, after string, path string")
    row = found.select(*(v.alias(k) for k, v in secret_scan._features().items())).first().asDict()
    counts = {"digits": 3, "upper": 3, "letter_to_digit": 3, "digit_to_letter": 1, "case_changes": 2, "vowel_to_consonant": 2,
              "characters": 12, "dictionary": 4}
    assert {k: round(row[k] * 13) for k in counts} == counts and row["length"] == 13
    assert [row[k] for k in ("test_path", "assigned", "credential_near", "inside_path", "identifier_near")] == [1, 1, 0, 0, 0]


def test_forest_tells_by_transitions_alone(spark):
    # Made-up strings of equal length and the same characters: only their order differs.
    draw, rows = random.Random(4), []
    for i in range(400):
        letters, digits = draw.sample("bcdfghjkmn", 8), draw.sample("123456789", 8)
        mixed = i % 2
        secret = "".join(a + b for a, b in zip(letters, digits)) if mixed else "".join(letters + digits)
        rows.append((i, secret, " ", " ", None, float(mixed)))
    found = spark.createDataFrame(rows, "doc_id long, secret string, before string, after string, path string, label double")
    judged = secret_scan.judge(found.filter("doc_id >= 200").drop("label"), found.filter("doc_id < 200"))
    assert all(r.is_secret == bool(r.doc_id % 2) for r in judged.collect())


def test_rare_secrets_stay_in_the_fitting_sample(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "FIT_FINDINGS", 200)
    # Findings are made up for the test: 3 secrets, 5,000 numbers, and one number copied 5,000 times.
    rows = [(f"k3y{i}" * 5, "token = ", 1.0) for i in range(3)] + [(f"{i:016d}", "card ", 0.0) for i in range(5000)]
    rows += [("1" * 16, "card ", 0.0)] * 5000
    found = spark.createDataFrame(rows, "secret string, before string, label double").withColumns({"after": F.lit(""), "path": F.lit(None).cast("string")})
    sizes = Counter(r.label for r in secret_scan.fitting_sample(found).collect())
    assert sizes[1.0] == 3 and 120 < sizes[0.0] < 280
    judged = secret_scan.judge(found.drop("label"), found).filter("is_secret").collect()
    assert {r.secret for r in judged} == {r[0] for r in rows[:3]}


def test_secrets_without_a_plain_assignment(spark):
    draw = random.Random(3)
    run = lambda n, letters="0123456789abcdef": "".join(draw.choice(letters) for _ in range(n))
    mixed = "ABCDEFGHJKLMabcdefghjkm0123456789"
    # Keys, ids and numbers are made up for the test.
    secrets = {"Authorization: Bearer %s": run(40), "STRIPE_KEY=%s": "sk_" + "live_" + run(24, mixed), 'db_password_prod = "%s"': run(20, mixed),
               "-----BEGIN RSA PRIVATE KEY-----\n%s-----END RSA PRIVATE KEY-----": "".join(run(64, mixed) + "\n" for _ in range(4))}
    harmless = {"id %s": "123e4567-e89b-12d3-a456-426614174000", "sha256: %s": run(64), "card %s": "4000123412341234", "see %s": "reports/annual-report-2024"}
    rows = [(i, form % value) for i, (form, value) in enumerate([*secrets.items(), *harmless.items(), ("it is %s", run(32))])]
    found = secret_scan.candidates(spark.createDataFrame(rows, "doc_id long, text string"))
    labels = {r.doc_id: (r.secret, r.label) for r in secret_scan.known_findings(found).collect()}
    assert found.count() == 9 and [labels[i] for i in range(4)] == [(v, 1.0) for v in secrets.values()]
    assert [labels[i] for i in range(4, 8)] == [(v, 0.0) for v in harmless.values()] and labels[8][1] is None
    clean = secret_scan.redact_secrets(spark.createDataFrame(rows[:8], "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in clean} == {i: f % "[SECRET]" if i < 4 else f % v for i, (f, v) in enumerate([*secrets.items(), *harmless.items()])}


def test_passwords_of_any_characters(spark):
    # Passwords are made up for the test.
    forms = {'password = "%s" ok': "Tr0ub4dor&3", "password: %s": "correct-horse-battery", "pwd=%s": "P@ssw0rd-2024!",
             "{'db_password': '%s', 'a': 1}": "two words", 'secret = "%s"': 'a\\"b', "the cat has the password: %s": "cat7"}
    harmless = ["password: the string that the user enters", "password = None", "author: John Smith", "std::auth::login", "card 4000123412341234"]
    rows = [(i, form % value) for i, (form, value) in enumerate(forms.items())] + [(10 + i, text) for i, text in enumerate(harmless)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.secret for r in secret_scan.candidates(table).collect()}
    assert [found[i] for i in range(len(forms))] == [*forms.values()] and not {12, 13} & {*found}
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(table).collect()}
    assert clean == {**{i: form % "[SECRET]" for i, form in enumerate(forms)}, **{10 + i: text for i, text in enumerate(harmless)}}


def test_empty_tables(spark, tokenizer):
    empty = spark.createDataFrame([], SCHEMA)
    labels, items = spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([], "item_id long, text string")
    results = [language_model.score_documents(empty, F.lit(False)), near_duplicates.near_duplicates(empty),
               near_duplicates.drop_near_duplicates(empty), line_quality.clean_documents(empty), packing.pack(empty, tokenizer),
               token_counts.token_counts(empty, tokenizer), toxicity.score_toxicity(empty, labels, F.lit(False)),
               decontamination.find_contamination(empty, items), secret_scan.redact_secrets(empty)]
    assert [r.count() for r in results] == [0] * len(results)
    path = run_folder(spark, "archives")
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert web_archive.read_archives(spark, path).count() == 0
    path = run_folder(spark, "order")
    training_order.write_training_order(empty, tokenizer, path)
    assert training_order.read_training_order(spark, path, tokenizer).count() == 0
