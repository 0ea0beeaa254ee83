-- Every row of the menu_categories export, unchanged.
select * from menu_categories
