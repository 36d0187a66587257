WITH @poll_answers,
respondents AS (
    SELECT survey_id, question_id, count(DISTINCT response_id) AS answered FROM answers GROUP BY ALL
),
choices AS (
    SELECT survey_id, question_id, answer.choice_id, count(DISTINCT response_id) AS choice_count FROM answers GROUP BY ALL
)
SELECT *, 100 * choice_count / answered AS percentage
FROM choices JOIN respondents USING (survey_id, question_id)
WHERE choice_id IS NOT NULL
