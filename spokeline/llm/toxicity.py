"""Score texts for toxicity with a weighted grammar over clauses.

Small transducers read the words of a clause, one each for insults and threats,
targets, negation and reported speech. Their composition is one machine that
turns the clause into patterns, such as an insult aimed at someone, or a denied
one. A pattern's weight is the share of toxic texts among labelled ones that
hold it, drawn towards a prior while examples are few; a text's score combines
those of all its clauses. Insults that the word list lacks, and their common
beginnings, are learned from the same labelled texts. Spark's tasks count their
words; only those that tell toxic texts apart reach the driver.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.hashing import text_chunks
from spokeline.llm.repeats import to_batch
from spokeline.llm.storage import written
from spokeline.sources.tables import read_table

EXAMPLES = 3000  # labelled texts of each kind that are read to fit the grammar; clean ones up to four times as many
TOXIC_FROM = 0.7
BEGINNINGS = (4, 5, 6)  # lengths of word beginnings that can be learned, for inflected insults

INSULTS = """idiot idiots moron morons stupid dumb loser losers pathetic disgusting scum trash worthless clown garbage
imbecile fool jerk creep pig vermin filth coward freak retard bastard
dummkopf abschaum arschloch imbécile crétin connard ordure imbécil estúpido basura escoria""".split()
THREATS = "kill murder stab strangle shoot hurt hang burn töten umbringen tuer frapper matar golpear".split()
TARGETS = """you your yours yourself u he she they them him her people du dich dir ihr euch sie tu toi te vous ils elles
usted ustedes tú ti vosotros ellos ellas""".split()
NEGATIONS = "not no never none isn aren wasn don doesn didn nicht kein keine nie ne pas jamais nunca jamás".split()
REPORTS = """said says say wrote called claimed claims reported quoted quote sagte schrieb nannte dit disait écrit
dijo escribió llamó""".split()

# How likely a text is toxic if it has a clause with an insult or threat that is (aimed, denied, reported).
PRIORS = {(False, False, False): 0.85, (True, False, False): 0.95, (False, True, False): 0.5, (True, True, False): 0.5,
          (False, False, True): 0.5, (True, False, True): 0.6, (False, True, True): 0.3, (True, True, True): 0.3}
PRIOR_TEXTS = 4  # labelled texts that a prior weighs as much as

LETTERS = bytes(c if chr(c).isalpha() and c < 128 or c >= 128 else 32 for c in range(256))
CLAUSE_END = re.compile(rb"[.!?;:\n]+")


def encoded(words: list[str]) -> frozenset[bytes]:
    return frozenset(w.encode() for w in words)


OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)  # classes of words
WORD_CLASSES = {w: c for c, words in ((TARGET, TARGETS), (REPORT, REPORTS), (NEGATION, NEGATIONS)) for w in encoded(words)}


@dataclass(frozen=True)
class Transducer:
    """A machine over word classes: by state and class the next state and what it says of the word; by state what of the clause."""

    steps: tuple[tuple[tuple[int, frozenset[str]], ...], ...]
    ends: tuple[frozenset[str], ...]


def transducer(states: int, step: Callable, end: Callable = lambda state: ()) -> Transducer:
    table = tuple(tuple((n, frozenset(said)) for n, said in (step(s, c) for c in range(6))) for s in range(states))
    return Transducer(table, tuple(frozenset(end(s)) for s in range(states)))


def compose(one: Transducer, other: Transducer) -> Transducer:
    """The machine that is in a state of both at once and says what either says."""
    size = len(other.ends)

    def step(state: int, kind: int) -> tuple:
        (a, said), (b, more) = one.steps[state // size][kind], other.steps[state % size][kind]
        return a * size + b, said | more

    return transducer(len(one.ends) * size, step, lambda state: one.ends[state // size] | other.ends[state % size])


HITS = transducer(1, lambda state, kind: (0, {INSULT: ["insult"], THREAT: ["threat"]}.get(kind, [])))
# A denial reaches three words on, reported speech to the end of the clause. A target counts wherever it stands.
DENIALS = transducer(4, lambda state, kind: (3 if kind == NEGATION else max(0, state - 1), ["denied"] if state else []))
REPORTED = transducer(2, lambda state, kind: (int(state or kind == REPORT), ["reported"] if state else []))
AIMED = transducer(2, lambda state, kind: (int(state or kind == TARGET), []), lambda state: ["aimed"] if state else [])
CLAUSE = reduce(compose, (HITS, DENIALS, REPORTED, AIMED))


@dataclass(frozen=True)
class Grammar:
    """The words and word beginnings that count as insults or threats, and each pattern's weight."""

    insults: frozenset[bytes]
    beginnings: frozenset[bytes]
    threats: frozenset[bytes]
    weights: dict[tuple, float]

    def patterns(self, text: bytes) -> Counter:
        """How often each (threat, aimed, denied, reported) pattern occurs."""
        text = text.decode("utf-8", "replace").lower().encode()
        found: Counter = Counter()
        words = set(text.translate(LETTERS).split())
        hits = {w: THREAT for w in words & self.threats}
        hits |= {w: INSULT for w in words if w in self.insults or any(w[:n] in self.beginnings for n in BEGINNINGS)}
        if hits:
            classes = WORD_CLASSES | hits
            for clause in CLAUSE_END.split(text):
                if not hits.keys().isdisjoint(words := clause.translate(LETTERS).split()):
                    found.update(clause_patterns([classes.get(w, OTHER) for w in words]))
        return found

    def score(self, text: bytes) -> float:
        return 1 - math.prod((1 - self.weights[pattern]) ** times for pattern, times in self.patterns(text).items())


def clause_patterns(kinds: list[int]) -> list[tuple]:
    """One pattern for each insult or threat of a clause, given as word classes. A threat counts only if the clause has a target."""
    state, found = 0, []
    for kind in kinds:
        state, said = CLAUSE.steps[state][kind]
        if kind in (INSULT, THREAT):
            found.append(said)
    aimed = "aimed" in CLAUSE.ends[state]
    return [("threat" in said, aimed, "denied" in said, "reported" in said) for said in found if aimed or "insult" in said]


def listed_grammar(insults: Iterable[bytes] = (), beginnings: Iterable[bytes] = ()) -> Grammar:
    """The grammar of the word lists, and further words if given, with its priors as weights."""
    return Grammar(encoded(INSULTS) | frozenset(insults), frozenset(beginnings), encoded(THREATS),
                   {(threat, *key): prior for threat in (False, True) for key, prior in PRIORS.items()})


def features(words: list[bytes]) -> dict[bytes, tuple[bytes, bytes]]:
    """The distinct words of a text and their beginnings, which end in an asterisk: what stands around the first, and goes on after it."""
    found: dict[bytes, tuple[bytes, bytes]] = {}
    for before, word, after in zip([b"", *words], words, [*words[1:], b""]):
        around = before + b" " + after
        found.setdefault(word, (around, b""))
        for n in BEGINNINGS:
            if len(word) >= n:
                found.setdefault(word[:n] + b"*", (around, word[n:n + 1]))
    return found


def split_words(text: bytes) -> list[bytes]:
    return text.decode("utf-8", "replace").lower().encode().translate(LETTERS).split()


def toxic_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of toxic texts, with a checksum of what stands around them."""
    for _, texts in text_chunks(batches):
        rows = [(f, zlib.crc32(around), rest) for t in texts for f, (around, rest) in features(split_words(t)).items()]
        names, places, rests = zip(*rows) if rows else ((), (), ())
        yield to_batch("feature binary, place long, rest binary", feature=names, place=places, rest=rests)


def clean_uses(tried: frozenset[bytes]):
    """The task that counts the clean texts with each of the features tried."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: Counter = Counter()
        for _, texts in text_chunks(batches):
            for text in texts:
                uses.update(tried.intersection(features(split_words(text))))
        yield to_batch("feature binary, good long", feature=list(uses), good=list(uses.values()))
    return run


def learn_insults(labelled: DataFrame, share: float) -> list[bytes]:
    """Words and word beginnings that toxic texts use and clean ones don't, beyond chance over all words tried.

    Texts that hold a word in the same surroundings are copies of one text and
    count once. A beginning must go on in several ways; else a longer one or a
    whole word says the same more exactly.
    """
    if not 0 < share < 1:
        return []
    uses = written(labelled.where("toxic").select("text").mapInArrow(toxic_uses, "feature binary, place long, rest binary")
                   .groupBy("feature").agg(F.count_distinct("place").alias("bad"), F.count_distinct("rest").alias("rests")), "toxic-words")
    needed = math.log(max(1, uses.count()))  # about one of all words could pass by chance
    # Nine of ten texts with the word must be toxic, and even if all are, chance must be ruled out.
    often = uses.where((F.col("bad") >= 0.9 * needed / -math.log(share)) & ((F.col("rests") >= 3) | ~F.endswith("feature", F.lit(b"*"))))
    tried = frozenset(bytes(r.feature) for r in often.select("feature").collect())
    clean = labelled.where("not toxic").select("text").mapInArrow(clean_uses(tried), "feature binary, good long")
    counted = often.join(clean.groupBy("feature").agg(F.sum("good").alias("good")), "feature", "left").na.fill(0)

    def telling(bad: int, good: int) -> bool:
        rate = bad / (bad + good)
        if rate < 0.9 or rate <= share:
            return False
        gain = rate * math.log(rate / share) + ((1 - rate) * math.log((1 - rate) / (1 - share)) if rate < 1 else 0)
        return (bad + good) * gain > needed

    return [bytes(r.feature) for r in counted.where("bad >= 9 * good").collect() if telling(r.bad, r.good)]


def weigh_patterns(labelled: DataFrame, grammar: Grammar) -> Grammar:
    """The grammar with the share of toxic texts among those that hold a pattern as its weight, drawn towards its prior."""
    patterns = list(grammar.weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, len(patterns)), np.int64)
        for batch, texts in text_chunks(batches):
            for text, bad in zip(texts, batch.column("toxic").to_pylist()):
                for pattern in grammar.patterns(text):
                    seen[:, patterns.index(pattern)] += (1, bad)
        yield to_batch("pattern int, seen long, bad long", pattern=np.arange(len(patterns)), seen=seen[0], bad=seen[1])

    weights = dict(grammar.weights)
    for number, seen, bad in (labelled.mapInArrow(run, "pattern int, seen long, bad long").groupBy("pattern")
                              .agg(F.sum("seen"), F.sum("bad")).collect()):
        prior = grammar.weights[patterns[number]]
        weights[patterns[number]] = min(0.999, (bad + PRIOR_TEXTS * prior) / (seen + PRIOR_TEXTS))
    return replace(grammar, weights=weights)


def part_of(id_column: str, parts: int):
    """A fixed part from 0 to ``parts`` - 1 for each id (a null id is in part 0)."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts, F.lit(0))


def fit_on_labels(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "toxic") -> Grammar:
    """Fit on a bounded sample of labelled documents, picked by a hash of their ids; without labels, the word lists and priors."""
    rows = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).where(
        "id is not null and toxic is not null").distinct()
    pick = lambda kind, most: rows.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(most)
    chosen = pick(1, examples).unionByName(pick(0, 4 * examples))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    labelled = written(texts.join(F.broadcast(chosen), "id").select("text", (F.col("toxic") == 1).alias("toxic")), "labelled-texts")
    toxic, total = labelled.agg(F.count_if("toxic"), F.count("*")).first()
    found = learn_insults(labelled, toxic / max(1, total))
    return weigh_patterns(labelled, listed_grammar((f for f in found if not f.endswith(b"*")), (f[:-1] for f in found if f.endswith(b"*"))))


def score_toxicity(documents: DataFrame, grammar: Grammar, text_column: str = "text", score_column: str = "score",
                   keep_text: bool = True) -> DataFrame:
    """The documents with a score from 0 to 1 added, or put in place of a column of that name.

    Null and empty texts score 0; the whole text counts. Without
    ``keep_text``, texts don't travel back from the tasks that score them.
    """
    rows = documents if score_column == text_column else documents.drop(score_column)
    kept = [c for c in rows.columns if c != score_column and (keep_text or c != text_column)]
    schema = rows.select(*kept).withColumn(score_column, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, text_column):
            scores = pa.array([grammar.score(t) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), scores], [*kept, score_column])

    return rows.mapInArrow(run, schema)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a grammar fitted on two thirds of the labels; the others are held out."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    grammar = fit_on_labels(documents, labels.where(part_of("doc_id", 3) != 1))
    return score_toxicity(documents.select("doc_id", "text"), grammar, keep_text=False).select(
        "doc_id", (part_of("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
