"""Brute-force DuckDB reference query for exact vector search, used to verify the job in tests."""

VALID_EMBEDDING_PREDICATE = """
len(embedding) = 384 AND list_count(embedding) = 384
AND (list_min(embedding) <> 0 OR list_max(embedding) <> 0)"""

NEAREST_PASSAGES = f"""
WITH questions AS MATERIALIZED (
  SELECT question_id, embedding::DOUBLE[] AS asked FROM question_vectors WHERE {VALID_EMBEDDING_PREDICATE}
),
passages AS MATERIALIZED (SELECT * FROM passage_vectors WHERE {VALID_EMBEDDING_PREDICATE})
SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY similarity DESC, passage_id))::INT
         AS match_rank,
       passage_id, source_doc, similarity
FROM questions, LATERAL (
  SELECT passage_id, source_doc,
         round((1 + list_cosine_similarity(asked, embedding::DOUBLE[])) / 2, 4) AS similarity
  FROM passages
)
QUALIFY match_rank <= 2"""
