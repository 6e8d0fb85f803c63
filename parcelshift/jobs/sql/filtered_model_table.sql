-- needs: selected_facts = light_facts, model_table
SELECT * FROM model_table
