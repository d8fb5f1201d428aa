SELECT
    call_id, (place - 1)::INTEGER AS position, inputs[place] AS title, raw_output,
    @answer_label(raw_output) AS crisis_type
FROM (
    SELECT call_id, inputs, generate_subscripts(outputs, 1) AS place, unnest(outputs) AS raw_output
    FROM classifier_calls
)
