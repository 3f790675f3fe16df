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
), report AS (
    SELECT DISTINCT ON (report_number) report_number, coalesce(i.product_type, 'Other') AS product_type, reactions
    FROM caers_reports c LEFT JOIN industry i ON i.name = c.products[1].industry_name
    WHERE coalesce(len(products), 0) > 0 AND strpos(coalesce(products[1].industry_name, ''), 'Cosmetic') = 0
), named AS (
    SELECT DISTINCT report_number, product_type, reaction
    FROM (SELECT report_number, product_type, unnest(reactions) AS reaction FROM report) WHERE reaction IS NOT NULL
), pair AS (
    SELECT product_type, reaction, count(*) AS reports,
           (SELECT count(*) FROM report r WHERE r.product_type = n.product_type) AS type_reports,
           (SELECT count(*) FROM named m WHERE m.reaction = n.reaction) AS reaction_reports,
           (SELECT count(*) FROM report) AS all_reports
    FROM named n GROUP BY product_type, reaction
)
SELECT *, CASE WHEN reaction_reports > reports THEN
       (reports / type_reports) / ((reaction_reports - reports) / (all_reports - type_reports)) END AS prr
FROM pair
