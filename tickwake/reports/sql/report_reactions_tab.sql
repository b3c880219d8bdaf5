-- uses: request_boxes
SELECT * EXCLUDE (tab) FROM request_boxes WHERE tab = 'reactions'
