WITH @poll_answers
SELECT response_id, page_no, question_no, answer_no, survey_id, date_modified, page.id AS survey_page_id, question_id,
    answer.choice_id, answer.row_id, answer.text AS answer_text
FROM answers
