WITH industry(name, product_type) AS (
    VALUES
        ('Vit/Min/Prot/Unconv Diet(Human/Animal)', 'Supplement'),
        ('Dietary Conventional Foods/Meal Replacements', 'Supplement'),
        ('Powder Formula', 'Supplement'),
        ('Vegetables/Vegetable Products', 'Fresh Produce'),
        ('Fruit/Fruit Prod', 'Fresh Produce'),
        ('Prep Salad Prod', 'Fresh Produce'),
        ('Nuts/Edible Seed', 'Nuts/Seeds'),
        ('Fishery/Seafood Prod', 'Seafood'),
        ('Milk/Butter/Dried Milk Prod', 'Dairy'),
        ('Ice Cream Prod', 'Dairy'),
        ('Cheese/Cheese Prod', 'Dairy'),
        ('Egg/Egg Prod', 'Fresh Protein'),
        ('Meat, Meat Products And Poultry', 'Fresh Protein'),
        ('Bakery Prod/Dough/Mix/Icing', 'Bakery/Grains'),
        ('Cereal Prep/Breakfast Food', 'Bakery/Grains'),
        ('Whole Grain/Milled Grain Prod/Starch', 'Bakery/Grains'),
        ('Soft Drink/Water', 'Beverage'),
        ('Coffee/Tea', 'Beverage'),
        ('Candy W/O Choc/Special/Chew Gum', 'Confectionery'),
        ('Choc/Cocoa Prod', 'Confectionery'),
        ('Mult Food Dinner/Grav/Sauce/Special', 'Ready-to-Eat'),
        ('Soup', 'Ready-to-Eat'),
        ('Baby Food Products', 'Ready-to-Eat'),
        ('Snack Food Item', 'Ready-to-Eat'),
        ('Spices, Flavors And Salts', 'Ingredients'),
        ('Food Additives (Human Use)', 'Ingredients'),
        ('Dressings/Condiments', 'Ingredients'),
        ('Food Service/Convnce Store', 'Processed'),
        ('Macaroni/Noodle Prod', 'Processed')
), food AS (
    SELECT * FROM caers_reports
    WHERE coalesce(len(products), 0) > 0
      AND strpos(coalesce(products[1].industry_name, ''), 'Cosmetic') = 0
), ae AS (
    SELECT report_number,
           CASE WHEN regexp_full_match(date_created, '\d{8}') THEN CAST(try_strptime(date_created, '%Y%m%d') AS DATE) END
               AS report_date,
           CASE WHEN length(date_created) >= 8 THEN TRY_CAST(substr(date_created, 1, 4) AS INTEGER) END AS year,
           CASE WHEN length(date_created) >= 6 THEN TRY_CAST(substr(date_created, 5, 2) AS INTEGER) END AS month,
           products[1].industry_code AS industry_code, products[1].industry_name AS industry_category,
           coalesce(i.product_type, 'Other') AS product_type, products[1].name_brand AS product_name,
           TRY_CAST(trim(consumer.age) AS DOUBLE) AS age, lower(consumer.age_unit) AS unit,
           consumer.gender AS consumer_gender,
       coalesce(list_contains(outcomes, 'Hospitalization'), false) AS has_hospitalization,
       coalesce(list_contains(outcomes, 'Visited Emergency Room'), false) AS has_emergency_room,
       coalesce(list_contains(outcomes, 'Death'), false) AS has_death,
       coalesce(list_contains(outcomes, 'Life Threatening'), false) AS has_life_threatening,
       coalesce(list_contains(outcomes, 'Disability'), false) AS has_disability,
       coalesce(list_contains(outcomes, 'Allergic Reaction'), false) AS has_allergic_reaction,
       coalesce(list_contains(outcomes, 'Visited a Health Care Provider'), false) AS has_healthcare_visit,
           CAST(coalesce(len(reactions), 0) AS INTEGER) AS reaction_count,
           CAST(coalesce(len(outcomes), 0) AS INTEGER) AS outcome_count,
           reactions
    FROM food LEFT JOIN industry i ON i.name = food.products[1].industry_name
), fact AS (
    SELECT *, CASE WHEN report_date BETWEEN DATE '2012-01-01' AND DATE '2026-12-31'
                   THEN CAST(strftime(report_date, '%Y%m%d') AS INTEGER) END AS date_key,
           CASE WHEN age > 0 AND NOT isnan(age) AND NOT isinf(age) THEN CAST(trunc(
               CASE WHEN strpos(unit, 'month') > 0 THEN age / 12 WHEN strpos(unit, 'day') > 0 THEN age / 365
                    ELSE age END) AS INTEGER) END AS consumer_age
    FROM ae
), long AS (
    SELECT 'industry' AS dimension, industry_category AS value FROM fact
    UNION ALL SELECT 'product_type', product_type FROM fact
    UNION ALL SELECT 'year', CASE WHEN year >= 2015 THEN CAST(year AS VARCHAR) END FROM fact
    UNION ALL SELECT 'gender', consumer_gender FROM fact
), counts AS (
    SELECT dimension, value, count(*) AS report_count FROM long WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT dimension, value, report_count FROM (
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY report_count DESC, value) AS rn FROM counts)
WHERE dimension <> 'industry' OR rn <= 10
