-- Every row of the menu_products export, unchanged.
select * from menu_products
