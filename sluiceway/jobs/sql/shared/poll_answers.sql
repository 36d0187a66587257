responses AS (
    SELECT * FROM poll_responses
    WHERE date_modified IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY date_modified DESC, landing_id DESC) = 1
),
pages AS (
    SELECT *, generate_subscripts(answer_pages, 1) AS page_no, unnest(answer_pages) AS page FROM responses
),
questions AS (
    SELECT *, generate_subscripts(page.questions, 1) AS question_no, unnest(page.questions) AS question FROM pages
),
answers AS (
    SELECT *, question.id AS question_id, generate_subscripts(question.answers, 1) AS answer_no,
        unnest(question.answers) AS answer
    FROM questions
)
