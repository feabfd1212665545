-- The marketing categories and the codes that belong to each.
WITH categories (category, codes) AS (
    VALUES ('Champions', '445 454 455 544 545 554 555'),
           ('Loyal Customers', '335 344 345 354 355 435 444 543'),
           ('Potential Loyalists', '311 411 412 421 422 511 512'),
           ('New Customers', '313 314 315 413 414 415 424 425 513 514 515 521 522 523 531 532 533'),
           ('At Risk', '114 115 144 154 155 214 215'),
           ('Cannot Lose Them',
            '124 125 134 135 142 143 145 152 153 224 225 234 235 242 243 244 245 252 253 254 255'),
           ('Hibernating', '113')
)
SELECT customer_id, rfm_score, coalesce(category, 'Lost') AS customer_category
FROM $rfm_scores
LEFT JOIN (SELECT category, unnest(split(codes, ' ')) AS rfm_score FROM categories)
    USING (rfm_score)
