-- needs: selected_facts = predicted_facts, model_table
SELECT * FROM model_table
