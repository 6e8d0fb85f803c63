-- What a rank test compares: by default each cost of the model table.
-- needs: model_table
SELECT metric AS test, treated, round(y, 6) AS y FROM (UNPIVOT model_table ON cpo, cpp INTO NAME metric VALUE y)
