-- The accepted figures in the shape of guidance_metrics; the message id serves as event id.
-- uses: appended_figures
SELECT row_number() OVER (ORDER BY message_id, figure_no) AS id, message_id AS event_id, *
FROM appended_figures
