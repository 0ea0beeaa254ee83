-- Every row of the dining_tables export, unchanged.
select * from dining_tables
