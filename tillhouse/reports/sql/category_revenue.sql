-- uses: gold_category_sales
SELECT category, total_revenue FROM gold_category_sales
