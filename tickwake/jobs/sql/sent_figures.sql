-- Every figure of every distinct message.
SELECT * EXCLUDE (figures, filings),
       generate_subscripts(figures, 1)::INT AS figure_no, unnest(figures, recursive := true)
FROM (SELECT DISTINCT * FROM announcement_inbox)
