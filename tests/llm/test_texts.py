"""Decontamination, secrets, toxicity, mixing, sharding, token totals, quotations."""

import base64
import json
import os

from pyspark.sql import functions as F

from fleetfeat.llm.decontamination import benchmark_matches
from fleetfeat.llm.mixing import mix_sources, poisson_steps, power_targets
from fleetfeat.llm.quotations import conversations_from_quotes
from fleetfeat.llm.secret_scan import find_secrets, scan_secrets
from fleetfeat.llm.sharding import assign_slices, ring_points, shard_rows
from fleetfeat.llm.token_rollups import Tokenizer, commit_batch, count_changes, totals
from fleetfeat.llm.toxicity import fit_toxicity, toxicity_score
from tests.llm.conftest import prose

# Made-up benchmark question for the tests.
QUESTION = "A baker named Anna sold 12 loaves on Monday and then Anna sold 30 loaves more, so how many loaves were sold in all?"


def test_decontamination(spark, odd_docs, no_docs):
    bench = spark.createDataFrame([(1, QUESTION), (2, None), (3, ""), (4, "Name the river")], "item_id long, text string")
    other = QUESTION.replace("Anna", "Boris").replace("12", "7").replace("30", "45")
    broken = QUESTION.replace("Anna", "Boris", 1).replace("12", "7")
    docs = spark.createDataFrame([(1, prose(1, 50) + ". " + QUESTION), (2, other + " " + prose(2, 9)), (3, broken),
                                  (4, prose(3, 500)), (5, None), (6, "Please name the river now")], "doc_id long, text string")
    got = {r.doc_id: [(x.item, x.changed) for x in r.leaks] for r in benchmark_matches(docs, bench).collect()}
    assert got == {1: [(1, False)], 2: [(1, True)], 3: [], 4: [], 5: [], 6: [(4, False)]}
    assert benchmark_matches(odd_docs, bench).where("size(leaks) > 0").isEmpty()
    assert benchmark_matches(odd_docs, bench.limit(0)).count() == odd_docs.count()
    assert benchmark_matches(no_docs, bench).isEmpty()


def test_secrets():
    # All credentials here are made up for the test.
    def part(x):
        return base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")

    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'nobody'})}.c2lnbmF0dXJl"
    number = b"\x02\x10" + bytes(range(1, 17))
    key = base64.b64encode(b"\x30" + bytes([3 * len(number)]) + number * 3).decode()
    torn = base64.b64encode(b"\x30\x7f" + number * 3).decode()
    text = f"é Password: 'abcdefgh1' token=short AKIAABCDEFGHIJKL {'0af' * 11} {token} {key} {torn}"
    assert [(text[a:b].strip("'"), kind) for a, b, kind in find_secrets(text)] == [
        ("Password: 'abcdefgh1", "assign"), ("AKIAABCDEFGHIJKL", "access"), ("0af" * 11, "hex"), (token, "jwt"), (key, "der")]
    assert find_secrets("token: secret: abcdefghijk") == []


def test_key_files():
    # Keys made up for the test: a number and zero bytes.  The second one fills its lines.
    for size in (60, 94, 120):
        key = base64.b64encode(b"\x30" + bytes([size]) + b"\x02\x01\x00\x04" + bytes([size - 5]) + bytes(size - 5)).decode()
        for line_break in ("\n", "\r\n", "\\n"):
            body = line_break.join(key[k:k + 64] for k in range(0, len(key), 64))
            for after in ("-----END PRIVATE KEY-----", "Regards"):
                text = f"-----BEGIN PRIVATE KEY-----{line_break}{body}{line_break}{after}"
                assert [(text[a:b], kind) for a, b, kind in find_secrets(text)] == [(body, "der")]


def test_secret_scan_of_odd_rows(odd_docs):
    assert scan_secrets(odd_docs).where("size(secrets) > 0").isEmpty()


def test_toxicity(spark, odd_docs, no_docs):
    rows = [(k, prose(k, 40) + (" zorgwort " if k % 5 == 0 else " ") + prose(k + 999, 9), int(k % 5 == 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id < 250").select("doc_id", "toxic"))
    score = docs.where("doc_id >= 250").select("toxic", toxicity_score(docs, model).alias("s"))
    assert score.where("(s >= 0.7) <> (toxic = 1)").isEmpty()
    assert odd_docs.select(toxicity_score(odd_docs, model).alias("s")).where("s >= 0 and s < 0.7").count() == odd_docs.count()
    plain = fit_toxicity(no_docs, docs.limit(0).select("doc_id", "toxic"))
    insult = spark.createDataFrame([("You IDIOT",), ("hello",), (None,)], "text string")
    assert [r[0] >= 0.7 for r in insult.select(toxicity_score(insult, plain)).collect()] == [True, False, False]


def test_mixing(spark, odd_docs, no_docs):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"),
                                    F.when(F.col("id") < 4000, "big").otherwise("small").alias("source"))
    targets = spark.createDataFrame([("big", 1.0), ("small", 3.0)], "source string, weight double")
    mixed = mix_sources(docs, targets)
    count = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(count["big"] - 1500) < 200 and abs(count["small"] - 4500) < 350
    times = {r["count"]: r["n"] for r in mixed.where("source = 'small'").groupBy("doc_id").count()
             .groupBy("count").agg(F.count("*").alias("n")).collect()}
    assert abs(times[2] / 2000 - 0.2668) < 0.05  # Poisson with mean 2.25 at 2
    assert sorted(mixed.collect()) == sorted(mix_sources(docs.repartition(3), targets).collect())
    assert mix_sources(odd_docs, power_targets(odd_docs)).columns == odd_docs.columns
    assert mix_sources(no_docs, power_targets(no_docs)).isEmpty()


def test_sharding(spark, odd_docs, no_docs):
    docs = spark.range(5003).select(F.col("id").alias("doc_id"), F.lit(1).alias("Slot"))
    placed = shard_rows(docs, [docs["doc_id"]], shards=7).groupBy("shard").agg(
        F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")).collect()
    assert sorted(r.n for r in placed) == [714] * 2 + [715] * 5
    assert all(r.n == r.slots == r["last"] + 1 for r in placed)
    assert shard_rows(odd_docs, [odd_docs["doc_id"]]).count() == odd_docs.count()
    assert shard_rows(no_docs, [no_docs["doc_id"]]).isEmpty()


def test_another_shard_moves_few_rows():
    assert set(ring_points(7, 64)) < set(ring_points(8, 64))
    counts = dict.fromkeys(range(0, 1 << 16, 8), 1)
    before, after = ({s[0]: s[3] for s in assign_slices(counts, n, 64)} for n in (20, 21))
    assert sum(before[k] != after[k] for k in counts) < 0.3 * len(counts)  # a plain remainder moves 95 %


def test_token_totals(spark, odd_docs, no_docs, tmp_path):
    # A made-up vocabulary: all single bytes and one merge.
    tokens = [bytes([k]) for k in range(256)] + [b"ab"]
    vocabulary = tmp_path / "tiny.tiktoken"
    vocabulary.write_bytes(b"\n".join(base64.b64encode(t) + b" %d" % k for k, t in enumerate(tokens)))
    tokenizer = Tokenizer.load(str(vocabulary))
    few = spark.createDataFrame([("x", "en", "abab c", 1), ("x", "en", None, 1), ("x", "en", "ab", -1)],
                                "source string, lang string, text string, sign int")
    assert [tuple(r)[3:] for r in count_changes(few, tokenizer).collect()] == [(1, 3, 4)]
    store = str(tmp_path / "store")
    assert commit_batch(spark, store, "a", odd_docs.withColumn("sign", F.lit(1)), tokenizer)
    before = sorted(map(str, totals(spark, store).collect()))
    assert not commit_batch(spark, store, "a", odd_docs.withColumn("sign", F.lit(1)), tokenizer)
    assert before == sorted(map(str, totals(spark, store).collect()))
    commit_batch(spark, store, "b", no_docs.withColumn("sign", F.lit(1)), tokenizer)
    commit_batch(spark, store, "c", odd_docs.where("source = 'a'").withColumn("sign", F.lit(-1)), tokenizer)
    left = totals(spark, store)
    assert left.where("source = 'a'").isEmpty()
    assert left.agg(F.sum("documents")).first()[0] == odd_docs.where("source is null or source <> 'a'").count()

    # A crash while a batch is published leaves part of its files and no success marker.
    want = sorted(map(str, left.collect()))
    more = spark.createDataFrame([(s, "en", "ab", 1) for s in "pqrs"], "source string, lang string, text string, sign int")
    assert commit_batch(spark, store, "d", more, tokenizer)
    whole = sorted(map(str, totals(spark, store).collect()))
    (tmp_path / "store" / max(os.listdir(store)) / "_SUCCESS").unlink()
    assert sorted(map(str, totals(spark, store).collect())) == want
    assert commit_batch(spark, store, "d", more, tokenizer) and not commit_batch(spark, store, "d", more, tokenizer)
    assert sorted(map(str, totals(spark, store).collect())) == whole


def test_conversations(spark):
    # Made-up mail: 2 answers 1, 3 answers 2, 4 answers 1, and 9 quotes nobody.
    mail = [(1, "Is the pump on?"), (2, "> Is the  pump on\nYes."), (3, "> Yes.\n>> Is the pump on?\nThanks!"),
            (4, ">is the pump on?\n\nNo."), (9, "> never said\nHello"), (10, None), (11, ""), (None, "> Yes.")]
    got = conversations_from_quotes(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert [(r.message_id, r.conversation_id, r.depth, r.parent_id, r.text) for r in got if r.message_id and r.message_id < 9] == [
        (1, 1, 0, None, "Is the pump on?"), (2, 1, 1, 1, "Yes."), (4, 1, 1, 1, "No."), (3, 1, 2, 2, "Thanks!")]
    assert len(got) == len(mail)
    assert conversations_from_quotes(spark.createDataFrame([], "message_id long, text string")).isEmpty()


def test_trimmed_and_mixed_quotes(spark):
    # Made-up mail: 3 quotes one paragraph of 1, 4 quotes more of 2 than of 1, 5 quotes a lost message that quoted 2.
    mail = [(1, "The pump is loud.\n\nIt began on Monday.\n\nAnna"), (2, "Our drum does not turn at all any more.\nBoris"),
            (3, "> It began\n> on Monday.\n\nDid it leak?"), (4, "> The pump is loud.\nOdd.\n> Our drum does not turn at all any more.\nSame belt?"),
            (5, "> lost words\n>> Our drum does not turn at all any more.\nSo it is.")]
    got = conversations_from_quotes(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in got} == {1: None, 2: None, 3: 1, 4: 2, 5: 2}


def test_verbatim_items(spark):
    # Made-up benchmark questions: short, with names first, and long.
    long = prose(5, 80)
    bench = spark.createDataFrame([(1, "What is 12 times 7?"), (2, "Anna met Boris and Clara in Paris"), (3, long)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "So what is 12 times 7? Say."), (2, "anna met boris and clara in paris"), (3, "1) Anna met Boris and Clara in Paris"),
                                  (4, "x " + " ".join(long.split()[30:55]) + " y"), (5, "What is 12 times 8?")], "doc_id long, text string")
    assert {r.doc_id: [(x.item, x.changed) for x in r.leaks] for r in benchmark_matches(docs, bench).collect()} == {
        1: [(1, False)], 2: [(2, False)], 3: [(2, False)], 4: [(3, False)], 5: []}


def test_wrapped_keys():
    # A key made up for the test: a number and zero bytes.
    key = base64.b64encode(b"\x30\x78\x02\x01\x00\x04\x73" + bytes(115)).decode()
    for width in (20, 48, 64, 100):
        for line_break in ("\n    ", "\n> ", "\n> > ", " ", "\\n  "):
            body = line_break.join(key[k:k + width] for k in range(0, len(key), width))
            for before, after in (("key: |" + line_break, "\nnext: 1"), ("-----BEGIN PRIVATE KEY-----" + line_break, line_break + "-----END PRIVATE KEY-----")):
                text = before + body + after
                assert [(text[a:b], kind) for a, b, kind in find_secrets(text)] == [(body, "der")], text


def test_rare_toxic_words(spark):
    # Made-up texts: each toxic word is in 4 of 500 toxic texts; the insult and the threat are in none.
    rows = [(k, prose(k, 30) + ("" if k % 5 else f" {chr(97 + k // 20 % 25)}{chr(97 + k // 500)}zorg"), int(k % 5 == 0)) for k in range(2500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"))
    texts = spark.createDataFrame([(prose(5000, 30) + " cazorg",), ("Du Vollidiot",), ("I will kill you",), (prose(5001, 30),)], "text string")
    assert [r[0] >= 0.7 for r in texts.select(toxicity_score(texts, model)).collect()] == [True, True, True, False]


def test_harmless_senses_and_reported_threats(spark):
    # Made-up texts; none of the words and threats is in a labelled text.
    rows = [(k, prose(k, 30) + ("" if k % 5 else " zorgwort"), int(k % 5 == 0)) for k in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    texts = ["A degenerate triangle has zero area", "Rounding may give subnormal numbers", "Vermin control for barns",
             "In the last act the innkeeper shouts I will kill you, but the brothers make peace and the play ends with a wedding"]
    harmless = spark.createDataFrame([(t,) for t in texts], "text string")
    for labels in (docs, docs.limit(0)):
        model = fit_toxicity(docs, labels.select("doc_id", "toxic"))
        assert harmless.where(toxicity_score(harmless, model) >= 0.7).isEmpty()


def test_secret_scan_is_linear_in_the_text():
    import hashlib
    import time
    sums = [hashlib.sha256(str(k).encode()).hexdigest() for k in range(10_000)]
    started = time.process_time()
    assert len(find_secrets("\n".join(sums))) == len(sums)
    assert time.process_time() - started < 3


def test_poisson_steps_at_any_rate(spark):
    import math
    rates = [0.0, 0.4, 30.0, 190.0, 500.0, 100_000.0]
    for r in spark.createDataFrame([(x,) for x in rates], "rate double").select("rate", poisson_steps(F.col("rate")).alias("p")).collect():
        total, want = 0.0, []
        for k in range(r.p.first + len(r.p.steps)):
            total += math.exp(k * math.log(r.rate) - r.rate - math.lgamma(k + 1)) if r.rate else 1.0
            want.append(total)
        assert max(abs(a - b) for a, b in zip(r.p.steps, want[r.p.first:])) < 1e-8
        assert r.p.first == 0 or want[r.p.first - 1] < 1e-12
        assert abs(r.p.steps[-1] - 1) < 1e-8 and len(r.p.steps) < 20 * r.rate ** 0.5 + 250
