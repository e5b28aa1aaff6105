"""Queries over `corpus_lines`, `index_keywords`, `saved_searches`, `doc_revisions`, `ticket_lines` and `documents`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypath.jobs.text import StoredIndex
from tallypath.operators.text import (
    citations,
    clusters,
    index,
    keyword_reports,
    positions,
    profiles,
    search,
    vocabulary,
)
from tallypath.operators.text.index import Keywords
from tallypath.runtime.lineage import new_scratch_path
from tallypath.sources import index_files
from tallypath.sources.tables import read_table, write_table

# Keywords to index in the `documents` table.
DOCUMENT_KEYWORDS = ("the", "The", "the.", "der", "que", "TCP")
JOURNAL_DOC = "journal.txt"


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines", spread=True)


def keywords(spark: SparkSession, data_dir: str) -> Keywords:
    return Keywords(read_table(spark, data_dir, "index_keywords"))


def keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of per-document keyword counts. Very common keywords span multiple rows."""
    return index.build_index_blocks(
        index.keyword_counts(corpus(spark, data_dir), keywords(spark, data_dir))
    )


def write_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyword index as text files, one line per keyword, and read it back."""
    output_path = new_scratch_path(spark, "index")
    index_files.write_index(keyword_index(spark, data_dir), output_path)
    return index_files.read_index(spark, output_path)


def table_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyword index for documents stored as table rows."""
    documents_df = read_table(spark, data_dir, "documents", spread=True)
    named_docs_df = documents_df.select(
        F.concat(F.lit("doc"), "doc_id", F.lit(".txt")).alias("doc"), "text"
    )
    return index.build_inverted_index(
        named_docs_df, Keywords.of(spark, DOCUMENT_KEYWORDS)
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in the corpus with its position in the line."""
    return index.tokenize(corpus(spark, data_dir))


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every keyword occurrence in the corpus."""
    return index.filter_keywords(tokenize(spark, data_dir), keywords(spark, data_dir))


def ticket_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each trouble ticket token per document. This keyword list grows with the data."""
    ticket_tokens_df = index.tokenize(
        read_table(spark, data_dir, "ticket_lines", spread=True)
    ).select("token")
    return index.keyword_counts(corpus(spark, data_dir), Keywords(ticket_tokens_df))


def line_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords per line so that users can locate the matching lines."""
    return index.count_keywords_per_line(
        corpus(spark, data_dir), keywords(spark, data_dir)
    )


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-document term frequencies, range-partitioned by token so that lookups skip most files."""
    counts_df = index.term_frequencies(corpus(spark, data_dir)).repartitionByRange(
        "token", "doc"
    )
    return write_table(
        counts_df, new_scratch_path(spark, "term-frequencies"), "token", "doc"
    )


def posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each keyword's posting list in blocks, sorted by ascending term frequency."""
    return index.build_posting_lists(
        index.keyword_counts(corpus(spark, data_dir), keywords(spark, data_dir))
    )


def format_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each keyword's posting blocks as text."""
    return index.format_postings(posting_lists(spark, data_dir))


def full_posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build posting blocks for the full vocabulary and write them as an index table."""
    blocks_df = index.build_posting_lists(
        index.term_frequencies(corpus(spark, data_dir)), "token"
    )
    return write_table(
        blocks_df, new_scratch_path(spark, "posting-blocks"), "token", "block_no"
    )


def positional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of token positions per file, stored in sections of bounded size."""
    sections_df = positions.build_positional_sections(corpus(spark, data_dir))
    return positions.merge_sections(
        write_table(sections_df, new_scratch_path(spark, "positions"), "token")
    )


def folded_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords ignoring case and surrounding punctuation, alongside the exact-match counts."""
    return keyword_reports.build_normalized_index(
        corpus(spark, data_dir), keywords(spark, data_dir)
    )


def keyword_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occurrence, line and document counts for each keyword."""
    return keyword_reports.keyword_statistics(
        corpus(spark, data_dir), keywords(spark, data_dir)
    )


def keyword_top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each keyword by term frequency."""
    return keyword_reports.top_documents(
        corpus(spark, data_dir), keywords(spark, data_dir)
    )


def keyword_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every keyword occurrence with its surrounding context."""
    return keyword_reports.build_concordance(
        corpus(spark, data_dir), keywords(spark, data_dir)
    )


def keyword_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspellings and variants at edit distance 1 from a keyword."""
    return keyword_reports.find_fuzzy_matches(
        corpus(spark, data_dir), keywords(spark, data_dir)
    )


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document co-occurrence counts and lift for keyword pairs."""
    return profiles.compute_cooccurrence(
        corpus(spark, data_dir), keywords(spark, data_dir)
    )


def keyword_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new keywords from tokens whose usage is similar to an existing keyword's."""
    return vocabulary.suggest_keywords(
        corpus(spark, data_dir), keywords(spark, data_dir)
    )


def ticket_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find synonyms of each keyword in trouble tickets, which a search for the keyword would miss."""
    tickets_df = read_table(spark, data_dir, "ticket_lines", spread=True)
    return vocabulary.find_keyword_synonyms(tickets_df, keywords(spark, data_dir))


def index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the corpus's keyword counts, upsert the revisions, and return the counts before and after."""
    stored_index = StoredIndex(
        spark, new_scratch_path(spark, "keyword-counts"), keywords(spark, data_dir)
    )
    stored_index.load(corpus(spark, data_dir))
    stored_index.apply(read_table(spark, data_dir, "doc_revisions"))
    return stored_index.changes_since(0)


def search_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the documents containing all required terms and no excluded terms."""
    return search.boolean_search(
        corpus(spark, data_dir), read_table(spark, data_dir, "saved_searches")
    )


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the ten most relevant documents."""
    return search.ranked_search(
        corpus(spark, data_dir), read_table(spark, data_dir, "saved_searches")
    )


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return the files containing its terms as an exact phrase."""
    return search.phrase_search(
        corpus(spark, data_dir), read_table(spark, data_dir, "saved_searches")
    )


def search_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved search, return each file's shortest span containing all search terms."""
    return search.proximity_search(
        corpus(spark, data_dir), read_table(spark, data_dir, "saved_searches")
    )


def vocabulary_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the vocabulary by frequency, with cumulative coverage."""
    return vocabulary.rank_vocabulary(corpus(spark, data_dir))


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tokens for each document by TF-IDF."""
    return vocabulary.find_distinctive_terms(corpus(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of a full index, per top-level folder and overall."""
    return vocabulary.estimate_vocabulary_size(corpus(spark, data_dir))


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams with approximate counts."""
    return vocabulary.find_frequent_phrases(corpus(spark, data_dir))


def related_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's five approximate nearest neighbours by keyword profile."""
    return profiles.find_similar_documents(
        profiles.build_keyword_profiles(
            corpus(spark, data_dir), keywords(spark, data_dir)
        )
    )


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into eight clusters by keyword profile."""
    return clusters.cluster_documents(
        corpus(spark, data_dir), keywords(spark, data_dir)
    )


def citation_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's citation counts and its distance in hops from the journal."""
    return citations.citation_distances(corpus(spark, data_dir), JOURNAL_DOC)
