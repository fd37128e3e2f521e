-- One compartment label per level-4 category.
SELECT DISTINCT category_l4, 'NA' AS compartmenttype FROM product_details
