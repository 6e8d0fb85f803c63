-- needs: predicted_packages
SELECT * EXCLUDE (prediction) FROM predicted_packages
