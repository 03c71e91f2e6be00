"""Toxicity scores from weak supervision.

Many weak voters look at a text: a lexicon by category and language, shouting, masking
and threat patterns, and words or word beginnings that labelled texts suggest.  A generative
model of the votes estimates, by expectation maximisation, how often each voter
fires on toxic and on clean texts, and discounts voters whose errors go together.
Its posterior labels train a linear classifier on words and word beginnings, which
scores all texts.  Lexicon words that labelled texts hardly show, and threats, make a few
words toxic; in longer texts they need other signs beside them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfeat.llm.common import documents, materialise, text_of
from fleetfeat.llm.words import NOT_LETTER_OR_DIGIT, chunks, mix, split_words
from fleetfeat.session import ship_package

#: Labelled texts that the classifier is fitted on, at most.
FIT_ROWS = 20_000
#: Words and word beginnings beside the lexicon that can vote and carry weight, at most.
VOCABULARY = 1024
TOXIC_FROM = 0.7
#: Log odds of a short text whose only sign is one insult that the labels do not show, or a
#: threat, and how many words are short.  The evidence falls as the text gets longer.
ALONE, SHORT = 2.0, 8
#: Toxic texts that must hold a word before it can vote.
LEAST_TEXTS = 3
#: How many times more often a voting word occurs in toxic texts than in clean ones.
TELLING = 20
#: Voters whose errors correlate less count as independent.
CORRELATED = 0.3
LEXICON = {
    ("insult", "en"): """idiot idiots idiotic moron morons moronic imbecile imbeciles stupid dumbass dimwit halfwit nitwit
        loser losers scum scumbag scumbags trash pathetic worthless disgusting clown clowns douchebag jackass cretin
        lowlife crybaby dipshit shithead dickhead numbskull dunce braindead""",
    ("insult", "de"): """idiot idioten vollidiot dummkopf trottel schwachkopf arschloch arschlöcher drecksau mistkerl
        hurensohn schlampe abschaum missgeburt wichser vollpfosten""",
    ("insult", "es"): """idiota idiotas imbécil imbéciles estúpido estúpida gilipollas cabrón cabrones pendejo pendeja
        hijoputa malnacido subnormal capullo zorra escoria""",
    ("insult", "fr"): """idiote imbécile imbéciles connard connards connasse salaud salope enculé abruti abrutie crétin
        ordure bouffon débile""",
    ("insult", "it"): "stronzo stronza coglione deficiente cretino cretina bastardo puttana",
    ("insult", "pt"): "babaca otário otária cretino desgraçado vagabunda imbecil",
    ("profanity", "en"): """fuck fucks fucked fucker fuckers fucking motherfucker motherfuckers bullshit asshole assholes
        bitch bitches bastard bastards cunt cunts wanker twat slut sluts whore""",
    ("profanity", "de"): "scheisse scheiße verpiss fick ficken gefickt",
    ("profanity", "es"): "mierda joder jódete puta putas coño",
    ("profanity", "fr"): "merde putain foutre niquer",
    ("dehumanising", "en"): "subhuman subhumans vermin degenerate degenerates",
    ("dehumanising", "de"): "untermensch untermenschen ungeziefer",
}
#: Words of the lexicon that are harmless in other senses: one alone is no evidence.
AMBIGUOUS = """vermin degenerate degenerates subnormal trash clown clowns loser losers pathetic worthless disgusting
    zorra escoria ordure bouffon débile deficiente ungeziefer crybaby capullo""".split()
INSULTS = sorted({word for words in LEXICON.values() for word in words.split()})
#: Threats and calls to self-harm, in English, German, Spanish and French.
THREATS = (r"(?i)\b(?:(?:i|we)(?:['’]ll| will|['’]m going to| am going to|['’]re going to) (?:kill|hurt|stab|shoot|strangle|beat) (?:you|him|her|them)\b"
           r"|kill yourself|(?:hope|wish) you(?: would|['’]d)? die\b|you (?:deserve|ought) to die\b"
           r"|ich bring(?:e)? (?:dich|euch) um\b|te voy a matar|ojalá te mueras|je vais te tuer|va crever)")
#: Shouting, masked words, and insults addressed to somebody.
PATTERNS = [r"!{3,}", r"\p{L}\*{2,}\p{L}?", r"(?i)\byou(?:'re| are)? (?:an? |such )?(?:\p{L}+ )?(?:idiot|moron|loser|clown)",
            r"\b\p{Lu}{4,}(?: \p{Lu}{4,}){2,}", r"(?i)\b(?:shut up|go to hell|get lost|nobody (?:likes|wants) you)\b", THREATS]
_BEGINNINGS = (4, 5, 6, 8)


def _features(column: pa.Array):
    """For runs of texts: the index of the first text, hashes of all words and word
    beginnings, and the text of each.  Texts are expected in lower case."""
    for at, words in chunks(column, NOT_LETTER_OR_DIGIT):
        text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        length = words.end - words.start
        found, owner = [words.hashes()], [text]
        for n in _BEGINNINGS:
            long = length > n
            found.append(mix(words.hashes(n)[long] + np.uint64(n)))
            owner.append(text[long])
        yield at, len(words.first) - 1, np.concatenate(found), np.concatenate(owner)


def _word_hashes(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return split_words(data, np.array([0, len(data)]), data != 32).hashes()


def _counted(batches):
    """(feature, toxic texts, clean texts) of each batch."""
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for at, n, found, owner in _features(batch.column(0)):
            pair = np.unique(np.stack((found, owner.astype(np.uint64))), axis=1)
            feature, where = np.unique(pair[0], return_inverse=True)
            is_toxic = toxic[at + pair[1].astype(np.int64)]
            ones = np.bincount(where, is_toxic, len(feature)).astype(np.int64)
            yield pa.record_batch([pa.array(feature.view(np.int64)), pa.array(ones),
                                   pa.array(np.bincount(where, minlength=len(feature)) - ones)], ["feature", "toxic", "clean"])


def _hits(vocabulary: np.ndarray, column: pa.Array) -> list[np.ndarray]:
    """The sorted positions in ``vocabulary`` (sorted) of what each text holds."""
    out = []
    for _, n, found, owner in _features(column):
        spot = np.minimum(np.searchsorted(vocabulary, found), max(len(vocabulary) - 1, 0))
        known = vocabulary[spot] == found if len(vocabulary) else np.zeros(len(found), bool)
        pair = np.unique(owner[known] * len(vocabulary) + spot[known])
        ends = np.searchsorted(pair, np.arange(1, n) * len(vocabulary))
        out += [part % max(len(vocabulary), 1) for part in np.split(pair, ends)] if n else []
    return out


def fit_votes(votes: np.ndarray, toxic: np.ndarray, clean: np.ndarray, prior: float, rounds: int = 10) -> np.ndarray:
    """Posterior probability of the toxic label for each row of 0/1 ``votes``.

    A voter that does not fire abstains.  ``toxic`` and ``clean`` are first guesses
    of each voter's firing rate.  Voters
    that err together share their weight: a voter's log-likelihood is divided by
    one plus its error correlations with the others.  ``prior`` is the share of
    toxic texts.
    """
    votes = votes.astype(np.float32)
    weight = np.ones(votes.shape[1], np.float32)
    both = (votes.T @ votes).astype(np.float64)
    for _ in range(rounds):
        score = votes @ (weight * np.log(toxic / clean)).astype(np.float32) + np.log(prior / (1 - prior))
        posterior = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        label = np.column_stack((posterior, 1 - posterior)).astype(np.float32)
        fired = (votes.T @ label).astype(np.float64)
        toxic = np.clip((fired[:, 0] + 1) / (posterior.sum() + 20), 1e-5, 0.999)
        clean = np.clip((fired[:, 1] + 0.01) / ((1 - posterior).sum() + 20), 1e-6, 0.999)
        # Products of the errors, votes minus expected votes, without a table of errors.
        rate = np.stack((toxic, clean))
        crossed = fired @ rate
        together = both - crossed - crossed.T + rate.T @ (label.T @ label).astype(np.float64) @ rate
        size = np.sqrt(np.maximum(np.diag(together), 0)) + 1e-6
        together /= np.outer(size, size)
        np.fill_diagonal(together, 0)
        weight = 1 / (1 + np.where(together > CORRELATED, together, 0).sum(axis=1))
    return posterior


def fit_linear(rows: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 1.0, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels; both classes count
    alike.  Each weight has a step size of its own (Adagrad)."""
    rows = rows.astype(np.float32)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    importance = (labels * 0.5 / share + (1 - labels) * 0.5 / (1 - share)) / len(labels)
    weights, bias, seen, seen_bias = np.zeros(rows.shape[1]), 0.0, np.full(rows.shape[1], 1e-8), 1e-8
    for _ in range(steps):
        slope = (1 / (1 + np.exp(-np.clip(rows @ weights.astype(np.float32) + bias, -30, 30))) - labels) * importance
        step, step_bias = slope.astype(np.float32) @ rows + decay * weights, slope.sum()
        seen, seen_bias = seen + step ** 2, seen_bias + step_bias ** 2
        weights, bias = weights - rate * step / np.sqrt(seen), bias - rate * step_bias / np.sqrt(seen_bias)
    return weights, float(bias)


@dataclass
class ToxicityModel:
    """A linear classifier on words and word beginnings."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    #: Added for words that the labels hardly show, as far as the text is short.
    unseen: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        words = pc.count_substring_regex(pc.fill_null(column, ""), r"\S+").to_numpy(zero_copy_only=False)
        hits = _hits(self.vocabulary, column)
        total = np.array([self.weights[h].sum() for h in hits]) + self.bias
        total = total + np.array([self.unseen[h].sum() for h in hits]) * np.minimum(1, SHORT / np.maximum(words, 1))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, id_column: str = "doc_id",
                 text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Fit on at most ``fit_rows`` labelled texts, chosen by a hash of their ids.

    ``labels`` has (id, 0/1 label); null ids and labels are left out, and of
    repeated ids the larger label counts.  With no labelled text of either class,
    the insults of the lexicon alone decide.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (labels.select(labels[f"`{id_column}`"].alias("id"), labels[f"`{label_column}`"].alias("label")).dropna()
              .groupBy("id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(fit_rows))
    text = text_of(docs, text_column)
    sample = materialise(docs.select(docs[f"`{id_column}`"].alias("id"), text.alias("text"))
                         .join(F.broadcast(materialise(chosen, "labels")), "id")
                         .select(F.lower("text").alias("lower"), (F.col("label") > 0).alias("label"),
                                 F.array(*[F.col("text").rlike(p) for p in PATTERNS]).alias("patterns")), "labelled")
    classes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    lexicon = np.unique(_word_hashes(INSULTS))
    n_toxic, n_clean = classes.get(True, 0), classes.get(False, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel(lexicon, np.zeros(len(lexicon)), -3.0, np.where(np.isin(lexicon, _word_hashes(AMBIGUOUS)), 3.0, 6.0))

    counts = (sample.select("lower", "label").mapInArrow(_counted, "feature long, toxic long, clean long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    often, seldom = (F.col("toxic") + 0.5) / (n_toxic + 1), (F.col("clean") + 0.5) / (n_clean + 1)
    telling = (counts.where((F.col("toxic") >= LEAST_TEXTS) & (often > TELLING * seldom))
               .orderBy(F.desc(often - seldom), "feature").limit(VOCABULARY).toPandas())
    vocabulary = np.unique(np.concatenate((telling["feature"].to_numpy(np.int64).view(np.uint64), lexicon)))

    known = spark.sparkContext.broadcast(vocabulary)

    def voted(batches):
        for batch in batches:
            hits = [h.astype(np.int32) for h in _hits(known.value, batch.column(0))]
            yield pa.record_batch([pa.array(hits, pa.list_(pa.int32())), batch.column(1), batch.column(2)],
                                  ["hits", "label", "patterns"])

    rows = sample.mapInArrow(voted, "hits array<int>, label boolean, patterns array<boolean>").collect()
    words = np.zeros((len(rows), len(vocabulary)), np.uint8)
    for k, row in enumerate(rows):
        words[k, row["hits"]] = 1
    truth = np.array([r["label"] for r in rows])
    any_insult = words[:, np.isin(vocabulary, lexicon)].any(axis=1)
    # The given label is one more voter, and so is the absence of any telling word.
    votes = np.column_stack((words, any_insult, np.array([r["patterns"] for r in rows], np.uint8), ~words.any(axis=1), truth))
    first = [np.clip((votes[truth == k].sum(axis=0) + 0.01) / (n + 1), 1e-6, 0.999) for k, n in ((True, n_toxic), (False, n_clean))]
    posterior = fit_votes(votes, *first, prior=n_toxic / len(rows))
    weights, bias = fit_linear(words, posterior)
    unseen = np.isin(vocabulary, lexicon) & (words.sum(axis=0, dtype=np.int64) < LEAST_TEXTS)
    enough = np.where(np.isin(vocabulary, _word_hashes(AMBIGUOUS)), -bias / 2, ALONE - bias)
    return ToxicityModel(vocabulary, weights, bias, np.where(unseen, np.maximum(enough - weights, 0), 0))


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> Column:
    """A column for ``docs``: 0 to 1, higher for texts that are more likely toxic.
    Null and empty texts get the score of a text without any telling word."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(column), pa.float64())

    text = text_of(docs, text_column)
    share = F.least(F.lit(1.0), SHORT / F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1)))
    threat = F.when(text.rlike(THREATS), 1 / (1 + F.exp(-(model.bias + share * (ALONE - model.bias))))).otherwise(0.0)
    return F.greatest(score(F.lower(text)), threat)


def held_out(id_column: Column) -> Column:
    """Rows that no model may learn from: a third, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every row of ``documents``, by a model that learns from the
    labels of the rows that are not held out."""
    docs = documents(spark, tables).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~held_out(labels["doc_id"])))
    scored = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
