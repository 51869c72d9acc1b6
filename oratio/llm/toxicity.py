"""Score texts for toxicity with boosted trees over a few dense features.

The features count insults, insults written with stand-in characters, insults close
to a word for "you", capitals and shouting. The lexicon of insults starts from a fixed
list and adds words that labelled documents show to be toxic. Trees are
boosted on part of the labelled documents; isotonic regression on the rest turns
their output into a probability.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oratio.llm.common import read_table, staged
from oratio.llm.language_id import held_out

#: Insults in English, German, French and Spanish.
INSULTS = """
asshole bastard bitch bullshit clown coward creep cretin crybaby degenerate despicable dickhead dimwit disgrace
disgusting douchebag dumb dumbass dummy failure filth filthy fool freak garbage gross halfwit hideous hypocrite idiot
idiotic idiots ignorant imbecile jackass jerk lame laughable liar loser losers lowlife lunatic maggot moron moronic
morons nitwit obnoxious parasite pathetic pig pigs prick psycho rat repulsive retard retarded revolting scum scumbag
shithead shitty sickening simpleton sleazy slimeball slut snake spineless stupid stupidity subhuman sucker swine thug
toad trash twat twit ugly useless vermin vile weakling weasel whore wimp worthless wretch
abschaum arschloch bloed blöd depp drecksau dummkopf ekelhaft hurensohn idioten miststück schlampe schwachkopf schwein trottel versager widerlich wichser
abruti connard connasse crétin débile dégueulasse enculé imbécile minable ordure pourriture salaud salope
asqueroso basura cabrón desgraciado escoria estúpido gilipollas idiota imbécil inútil maldito pendejo perdedor payaso puta
""".split()
YOU = "you your you're u ur du dich dir dein ihr euch tu toi te ton vous votre tú ti usted vosotros".split()
#: Characters that stand in for letters. As 1 may be i or l, these two count as one letter.
STAND_INS = ("@4031!$5l", "aaoeiissi")
#: A word with such a character before one of its letters, and one that also has a letter before it.
DISGUISED = r"(?<![\p{L}@4031!$5])[\p{L}@4031!$5]*[@4031!$5]\p{L}(?:[\p{L}@4031!$5]*[\p{L}@4031$5])?"
ODD = r"\p{L}+[@4031!$5]+\p{L}.*"
MAX_LABELLED = 20_000
#: Words that the lexicon may learn, and how surely they must mark toxic documents (a log-likelihood ratio).
MAX_LEARNED, LEAST_EVIDENCE = 500, 15.0
TREES, DEPTH = 20, 3
FEATURES = ["insults", "insults_per_word", "hidden_insults", "aimed_insults", "capital_share", "shouts_per_word", "odd_words_per_word"]


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}\p{N}']+")


def learn_lexicon(docs: DataFrame, labelled: DataFrame) -> list[str]:
    """``INSULTS`` and up to ``MAX_LEARNED`` words found in toxic documents and hardly ever in others.

    ``labelled`` (``doc_id, label``) is small enough to broadcast. A word's evidence is how much likelier
    its toxic documents are if it marks them than if it fell on documents at random.
    """
    words = docs.join(F.broadcast(labelled), "doc_id").select("label", F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    share = labelled.agg(F.avg("label")).first()[0] or 1.0
    held = words.where("length(word) > 2").groupBy("word").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all"))
    evidence = F.col("toxic") * F.log(F.col("toxic") / F.col("all") / share)
    sure = held.where("toxic >= 0.9 * all").withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
    return sorted({*INSULTS, *(r["word"] for r in sure.orderBy(F.desc("evidence"), "word").limit(MAX_LEARNED).collect())})


def add_toxicity_features(docs: DataFrame, lexicon: list[str] = INSULTS) -> DataFrame:
    """``docs`` with a column ``_<feature>`` for each of ``FEATURES``; null and empty texts have zeros.

    An insult is aimed if a word for "you" stands within four words of it. A hidden one is an insult
    once the characters that stand in for letters are read as these.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumn("_all", _words(text))
    plain = sorted({word.translate(str.maketrans(*STAND_INS)) for word in lexicon})

    def hides_insult(word: Column) -> Column:
        return F.translate(word, *STAND_INS).isin(plain) | F.translate(F.regexp_extract(word, ODD, 0), *STAND_INS).isin(plain)

    found = split.withColumns(
        {
            "_at": F.filter(F.transform("_all", lambda word, i: F.when(word.isin(lexicon), i)), lambda i: i.isNotNull()),
            "_disguised": F.regexp_extract_all(F.lower(text), F.lit(DISGUISED), F.lit(0)),
            "_words": F.greatest(F.size("_all"), F.lit(1)),
        }
    )
    aimed = F.filter("_at", lambda i: F.exists(F.slice("_all", F.greatest(i - 3, F.lit(1)), F.lit(9)), lambda word: word.isin(YOU)))
    features = {
        "_insults": F.size("_at").cast("double"),
        "_insults_per_word": F.size("_at") / F.col("_words"),
        "_hidden_insults": F.size(F.filter("_disguised", hides_insult)).cast("double"),
        "_aimed_insults": F.size(aimed).cast("double"),
        "_capital_share": F.regexp_count(text, F.lit(r"\p{Lu}")) / F.greatest(F.length(text), F.lit(1)),
        "_shouts_per_word": F.regexp_count(text, F.lit("[!?]{2,}")) / F.col("_words"),
        "_odd_words_per_word": F.size(F.filter("_disguised", lambda word: word.rlike(ODD))) / F.col("_words"),
    }
    return found.withColumns(features).drop("_all", "_at", "_disguised", "_words")


def score_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id, score`` for all ``docs``, learned from ``labels`` (``doc_id, toxic``; 1 is toxic).

    At most ``max_labelled`` labelled documents, chosen by a hash of their ``doc_id``, are learned from;
    a quarter of them calibrates the score. Labels of one kind give all documents that label as their score, and
    no labels give 0. Null and empty texts are scored like texts without any insult.
    """
    names = [f"_{f}" for f in FEATURES]
    some = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("double").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    some = staged(some, "toxicity-labels")
    texts = docs.select("doc_id", "text")
    features = staged(add_toxicity_features(texts, learn_lexicon(texts, some)).select("doc_id", *names), "toxicity-features")
    vectors = VectorAssembler(inputCols=names, outputCol="features")
    labelled = staged(features.join(F.broadcast(some), "doc_id").repartition(1).sortWithinPartitions("doc_id"), "toxicity-labelled")
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) == 0
    grown = labelled.where(~calibrates)
    if grown.select("label").distinct().count() < 2:
        return features.select("doc_id", F.lit(some.agg(F.avg("label")).first()[0] or 0.0).alias("score"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, minInstancesPerNode=5).fit(vectors.transform(grown))

    def boosted(rows: DataFrame) -> DataFrame:
        scored = trees.transform(vectors.transform(rows))
        return scored.withColumn("raw", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")

    check = labelled.where(calibrates)
    check = check if check.select("label").distinct().count() == 2 else labelled
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(boosted(check))
    return isotonic.transform(boosted(features)).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labelled documents."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = score_toxicity(docs, labels.where(~held_out(5, 0)))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
