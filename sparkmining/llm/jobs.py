"""The operators applied to the tables of a folder, each over all rows and whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmining.llm import alignment, chat, contamination, jaccard_join, language_id, near_duplicates, packing, page_text, quality, spelling, token_store, toxicity
from sparkmining.llm.tables import held_out, read, stored
from sparkmining.llm.tokens import tokenizer_path
from sparkmining.session import new_run_dir

STORE_TOKENIZER, STORE_END = "word_bpe_49k.json", 2
PACKING_TOKENIZER, PACKING_END = "byte_bpe_50k.json", 1
PIECE_TOKENIZER = "piece_bpe_32k.model"


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to a token store and list what it holds."""
    path = new_run_dir(spark, "token_store")
    token_store.write_token_store(read(spark, tables_dir, "documents"), path, tokenizer_path(STORE_TOKENIZER), STORE_END)
    return token_store.read_token_store(spark, path)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece, with its ids' checksum."""
    pieces = packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_path(PACKING_TOKENIZER), PACKING_END)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the benchmark passages in it."""
    marked = contamination.mark_benchmark_words(
        read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark")
    )
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return marked.select(
        "doc_id",
        "n_words",
        contamination.n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose word shingles are similar; the smallest id of a group is kept."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tell the language of every document with a model learnt from those not held out."""
    docs = read(spark, tables_dir, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    model = language_id.LanguageModel(docs.filter("NOT held_out"))
    found = language_id.identify(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity with a model learnt from labels not held out."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    labels = read(spark, tables_dir, "labels").filter(~held_out(F.col("doc_id")))
    scored = toxicity.score(docs, toxicity.ToxicityModel(docs, labels))
    return scored.select(
        "doc_id", "held_out", "score", (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and say whether the quality rules keep it."""
    docs = quality.with_measures(read(spark, tables_dir, "documents").select("doc_id", "text"))
    judged = quality.judge(docs, measured=quality.REPORTED)
    short = quality.RULES["too_short"](F.col("n_words"))
    repetitive = quality.RULES["repetitive"](F.col("n_words"), F.col("n_repeat_words"))
    return judged.select("doc_id", *quality.REPORTED, (short | repetitive).alias("base_failed"), "kept")


def described_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``) and describe what is read back from the result."""
    texts = stored(chat.formatted(chat.branches(chat.linear_replies(turns))), "chat")
    back, learnt = chat.read_back(F.col("text")), chat.learnt_text(F.col("segments"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return texts.select("conv_id", back.alias("turns"), learnt.alias("learnt"), "text").select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = page_text.extract(read(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of two tokenizers in every document."""
    files = tokenizer_path(PACKING_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)
    return alignment.align_corpus(read(spark, tables_dir, "documents"), *files)


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the words of all documents by spelling."""
    return spelling.spelling_variants(read(spark, tables_dir, "documents"))


def similar_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join all documents that have most of their word shingles in common."""
    return jaccard_join.jaccard_groups(read(spark, tables_dir, "documents"))
