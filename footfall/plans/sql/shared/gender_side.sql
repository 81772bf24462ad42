CASE $1 WHEN 'F' THEN 'female' WHEN 'M' THEN 'male' END
