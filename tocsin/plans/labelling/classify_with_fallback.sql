WITH considered AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY called_at, call_id)::INTEGER AS attempts
    FROM classifier_calls
    QUALIFY attempts <= 4
),
deciding AS (
    SELECT *, NOT coalesce(http_status = 200 AND len(outputs) = len(inputs), false) AS failed
    FROM considered
    QUALIFY attempts = coalesce(
        min(attempts) FILTER (http_status NOT IN (502, 503, 504)) OVER (PARTITION BY batch_id),
        max(attempts) OVER (PARTITION BY batch_id))
),
answers AS (
    SELECT *, CASE WHEN NOT failed THEN outputs[place] END AS answer
    FROM (SELECT *, generate_subscripts(inputs, 1) AS place FROM deciding)
)
SELECT
    batch_id, (place - 1)::INTEGER AS position, inputs[place] AS title,
    @answer_label(answer) AS crisis_type, attempts, failed
FROM answers
