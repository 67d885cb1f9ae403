-- uses: summary_transaction_fraud, summary_fake_review, summary_refund_abuse
SELECT * FROM summary_transaction_fraud
UNION ALL SELECT * FROM summary_fake_review
UNION ALL SELECT * FROM summary_refund_abuse
