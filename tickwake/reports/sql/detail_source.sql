-- The wide dataset with each return also rounded half to even to four places.
-- uses: full_dataset
SELECT *,
       (round_even((abnormal_return * 1000000)::BIGINT / 100, 0)::BIGINT * 0.0001)::DECIMAL(10, 4)
           AS shown_return
FROM full_dataset
