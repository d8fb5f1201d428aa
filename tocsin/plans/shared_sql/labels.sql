['natural_disaster', 'terrorist_attack', 'cyberattack', 'pandemic', 'war', 'financial_crisis',
 'civil_unrest', 'infrastructure_failure', 'environmental_crisis', 'crime', 'none']
