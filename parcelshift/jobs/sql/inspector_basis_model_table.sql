-- needs: selected_facts = inspected_facts, model_table
SELECT * FROM model_table
