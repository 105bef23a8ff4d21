"""Conversations in reply order, without the quotes that replies repeat.

Quote marks at the start of lines give each quoted passage its level.  Passages are cut into sentences,
normalised and hashed, and joined to the message of the same conversation that said them first.  The
message that most of a reply's outermost quotes come from is the one it answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.llm.columns import numbered
from custodia.session import scratch_dir

#: Quote marks at the start of a line, with at most one blank before each.
MARKS = r"^(?: ?>)+"


def _sentences(text):
    """Hashes and lengths of the normalised sentences of a text; those without a letter or digit are left out."""
    parts = F.transform(F.split(F.lower(text), r"(?<=[.!?])\s+"), lambda s: F.trim(F.regexp_replace(s, r"[^\p{L}\p{N}]+", " ")))
    return F.transform(F.filter(parts, lambda s: s != ""), lambda s: F.struct(F.xxhash64(s).alias("hash"), F.length(s).alias("size")))


def quoted_passages(messages: DataFrame) -> DataFrame:
    """``(conversation, turn, passage, level, text)`` for each run of lines with one quote level."""
    lines = (messages.where(F.col("text").rlike(f"(?m){MARKS}"))
             .select("conversation", "turn", "row", F.posexplode(F.split("text", "\r?\n")).alias("at", "line"))
             .withColumn("level", F.length(F.regexp_replace(F.regexp_extract("line", MARKS, 0), "[^>]", ""))))
    message = Window.partitionBy("row").orderBy("at")  # one message at a time
    runs = lines.withColumn("new", (F.col("level") != F.coalesce(F.lag("level").over(message), F.lit(-1))).cast("int"))
    runs = runs.withColumn("passage", F.sum("new").over(message)).where("level > 0")
    line = F.struct("at", F.regexp_replace("line", MARKS, "").alias("line"))
    return runs.groupBy("conversation", "turn", "row", "passage", "level").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(line)), lambda x: x.line), " ").alias("text"))


def _threads(replies: DataFrame, folder: str) -> DataFrame:
    """First turn of each reply chain and the distance to it.  Every step doubles how far back a turn looks."""
    spark, step = replies.sparkSession, 0
    seen = replies.select("conversation", "turn", F.coalesce("parent", "turn").alias("thread"), F.col("parent").isNotNull().cast("int").alias("depth"))
    while True:
        seen.write.parquet(f"{folder}/threads{step}")
        seen = spark.read.parquet(f"{folder}/threads{step}")
        further = seen.select("conversation", F.col("turn").alias("thread"), F.col("thread").alias("first"), F.col("depth").alias("more")).where("more > 0")
        if seen.where("depth > 0").join(further, ["conversation", "thread"], "left_semi").isEmpty():
            return seen
        seen = seen.join(further, ["conversation", "thread"], "left").select(
            "conversation", "turn", F.coalesce("first", "thread").alias("thread"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        step += 1


def order_replies(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text") -> DataFrame:
    """``messages`` without quoted lines, sorted so that every reply follows what it answers.

    Added, in place of columns of these names: ``reply_to``, the turn answered (null for none);
    ``thread``, the first turn of the chain of replies; ``reply_depth``, the steps from there; ``n_quotes``
    and ``n_linked``, quoted passages and those whose source was found.  Only earlier turns of the same
    conversation are sources.  A null text stays null.  A message without conversation or turn answers
    nothing; rows that share both are one message in the thread and keep their own texts.
    """
    spark = messages.sparkSession
    folder = scratch_dir(spark, "replies")
    added = ["reply_to", "thread", "reply_depth", "n_quotes", "n_linked"]
    names = [name for name in messages.columns if name not in added]
    messages, (conversation, turn, text) = numbered(messages.drop(*added), conversation, turn, text)
    key = [F.col(conversation).alias("conversation"), F.col(turn).alias("turn")]
    rows = messages.select(*key, F.col(text).alias("text")).where("conversation is not null and turn is not null").distinct()
    rows = rows.withColumn("row", F.xxhash64("conversation", "turn", "text"))
    own = lambda column: F.array_join(F.filter(F.split(column, "\r?\n"), lambda line: ~line.rlike(MARKS)), "\n")
    said = (rows.select("conversation", "turn", F.explode(_sentences(own(F.col("text")))).alias("s"))
            .groupBy("conversation", "s.hash").agg(F.min("turn").alias("source")))
    quoted_passages(rows).write.parquet(f"{folder}/passages")
    passages = spark.read.parquet(f"{folder}/passages")
    found = (passages.select("conversation", "turn", "row", "passage", "level", F.explode(_sentences(F.col("text"))).alias("s"))
             .select("*", "s.hash", "s.size").join(said, ["conversation", "hash"]).where("source < turn")
             .groupBy("conversation", "turn", "row", "passage", "level", "source").agg(F.sum("size").alias("size")))
    best = F.max_by("source", F.struct("size", "source"))
    linked = found.groupBy("conversation", "turn").agg(F.count_distinct("row", "passage").alias("n_linked"))
    parents = (found.where("level = 1").groupBy("conversation", "turn", "source").agg(F.sum("size").alias("size"))
               .groupBy("conversation", "turn").agg(best.alias("parent")))
    counts = passages.groupBy("conversation", "turn").agg(F.count("*").alias("n_quotes"))
    turns = (rows.select("conversation", "turn").distinct().join(parents, ["conversation", "turn"], "left")
             .join(counts, ["conversation", "turn"], "left").join(linked, ["conversation", "turn"], "left"))
    turns.write.parquet(f"{folder}/turns")
    turns = spark.read.parquet(f"{folder}/turns")
    threads = turns.join(_threads(turns, folder), ["conversation", "turn"]).select(
        F.col("conversation").alias("_conversation"), F.col("turn").alias("_turn"), F.col("parent").alias("reply_to"), "thread",
        F.col("depth").alias("reply_depth"), F.coalesce("n_quotes", F.lit(0)).alias("n_quotes"), F.coalesce("n_linked", F.lit(0)).alias("n_linked"))
    same = (F.col(conversation) == F.col("_conversation")) & (F.col(turn) == F.col("_turn"))
    out = messages.join(threads, same, "left").drop("_conversation", "_turn").withColumns({
        text: own(F.col(text)), "thread": F.coalesce("thread", turn),
        **{name: F.coalesce(name, F.lit(0)) for name in ("reply_depth", "n_quotes", "n_linked")}})
    return out.orderBy(conversation, "thread", "reply_depth", turn).select(*messages.columns, *added).toDF(*names, *added)
