-- uses: label_correlation
SELECT * FROM label_correlation WHERE top_negative OR top_positive
