SELECT
    points.* EXCLUDE (vector), query_id, query_text,
    coalesce(
        list_inner_product(vector::DOUBLE[], query_vector::DOUBLE[]) / nullif(
            sqrt(list_inner_product(vector::DOUBLE[], vector::DOUBLE[]))
            * sqrt(list_inner_product(query_vector::DOUBLE[], query_vector::DOUBLE[])), 0),
        0) AS cosine,
    round(cosine, 6) AS score
FROM (SELECT * FROM $1 WHERE @valid_vector(vector)) AS points
JOIN (SELECT * FROM search_requests WHERE @valid_vector(query_vector)) ON len(vector) = len(query_vector)
