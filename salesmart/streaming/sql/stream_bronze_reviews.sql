-- uses: bronze_messages
SELECT message_id, texts['review_id'] AS review_id, texts['order_id'] AS order_id,
    integers['review_score'] AS review_score, texts['review_comment_title'] AS review_comment_title,
    texts['review_comment_message'] AS review_comment_message,
    times['review_creation_date'] AS review_creation_date,
    times['review_answer_timestamp'] AS review_answer_timestamp
FROM bronze_messages
WHERE topic = 'topic_order_reviews' AND review_creation_date IS NOT NULL
