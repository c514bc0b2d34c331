-- uses: customer_dimension, churn_labels
SELECT customer_dimension.*, is_churned FROM customer_dimension JOIN churn_labels USING (customer_id)
