"""Common given names by gender and script.

Names that are first of all other words or places, such as May or Paris, are
not among them, since before a capital they rarely stand for a person.
"""

_WOMEN = """
Abigail Adriana Agnes Agnieszka Aisha Alejandra Alexandra Alice Alicia Alina Alison Allison Alma Amalia Amanda Amélie
Amina Amy Ana Anaïs Andrea Angela Angelika Angelina Anika Anita Anja Ann Anna Anne Annette Annika Antonella Antonia
Anya Ashley Astrid Audrey Aurélie Ayşe Barbara Beata Beatrice Beatriz Beatrix Belinda Bernadette Bertha Beth Betty
Beverly Bianca Birgit Blanca Brenda Bridget Brigitte Brittany Camila Camille Carina Carla Carmen Carol Carolina Caroline
Carolyn Caterina Catherine Cathy Cecilia Céline Charlotte Chiara Chloe Chloé Christina Christine Cindy Claire Clara
Claudia Colette Concepción Connie Consuelo Cristina Cynthia Dagmar Daniela Danielle Deborah Debra Delphine Denise Diana
Diane Dolores Donna Dora Doris Dorota Dorothy Edith Eileen Elaine Eleanor Elena Eleonora Elisa Elisabeth Elise Elizabeth
Ella Ellen Elsa Emilia Emily Emma Erica Erika Esther Ethel Eva Evelyn Fatima Federica Fiona Franziska Francesca Françoise
Freya Gabriela Gabriele Gabriella Gabrielle Geneviève Gertrud Giovanna Giulia Gladys Gloria Greta Guadalupe Gudrun
Hanna Hannah Hanne Heather Heidi Heike Helen Helena Helene Hélène Helga Henrietta Hilda Ida Ilse Ines Inés Inge Ingrid
Irene Irina Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jasmine Jean Jeanne Jelena Jennifer Jenny Jessica
Jill Joan Joana Joanna Johanna Josefina Josephine Joyce Juana Judith Judy Julia Juliana Julie Juliette Justine Karen Karin
Karina Karla Katarina Katarzyna Kate Katharina Katherine Kathleen Kathryn Kathy Katja Katrin Kelly Kerstin Khadija Kim
Kimberly Kirsten Klara Kristen Kristin Kristina Laetitia Larissa Laura Lauren Lea Leah Léa Lena Leonie Leticia Lidia Lieselotte
Linda Lisa Liv Lorena Lori Louisa Louise Lucia Lucía Lucie Lucy Luisa Luise Lydia Lynn Madeleine Magdalena Maja Małgorzata
Manon Manuela Marcela Margaret Margarita Margot Marguerite Maria María Mariam Mariana Marianne Marie Marina Marion Marisol
Marilyn Marjorie Marlene Marta Martha Martina Martine Mary Maryam Mathilde Maureen Megan Mei Melanie Melissa Mercedes Mia
Michaela Michelle Mila Mildred Mireille Miriam Molly Mónica Monica Monika Monique Montserrat Nadia Nadine Nancy Naomi Natalia
Natalie Nathalie Nicole Nicoletta Nina Noemi Nora Norma Olga Olivia Ottilie Pamela Patricia Patrizia Paula Paulina Pauline
Petra Phyllis Pilar Priya Priyanka Rachel Raquel Rebecca Regina Renate Renée Rita Roberta Rocío Rosa Rosalie Rosario Rose
Rosemary Roxana Ruth Sabine Sabrina Sally Samantha Sandra Sara Sarah Saskia Shannon Sharon Sheila Shirley Sigrid Silke Silvia
Simone Sofia Sofía Solveig Sonia Sonja Sophia Sophie Stefanie Stephanie Stéphanie Susan Susana Susanna Susanne Suzanne Svenja
Svetlana Sylvia Sylvie Tamara Tania Tanja Tatiana Teresa Theresa Thérèse Tiffany Tina Tracy Ulrike Ursula Valentina Valeria
Valérie Vanessa Vera Verónica Veronica Veronika Victoria Viktoria Violeta Virginie Vivian Wanda Wendy Ximena Yasmin Yolanda
Yvette Yvonne Zainab Zeynep Zofia Zoe Zuzanna
"""
_MEN = """
Aaron Abdul Abdullah Abraham Adam Adrian Adrien Agustín Ahmad Ahmed Alain Alan Albert Alberto Alejandro Aleksander Alessandro
Alex Alexander Alexandre Alexis Alfonso Alfred Alfredo Ali Álvaro Amir Anders Andreas Andrei Andrés Andrew Andrzej André Ángel
Anthony Antoine Anton Antonio António Armando Arnaud Arnold Arthur Arturo Arun Axel Barry Bartosz Bastian Benjamin Benoît Bernard
Bernd Bernhard Björn Bob Boris Brandon Brian Bruce Bruno Bryan Carl Carlo Carlos Cédric César Charles Chris Christof Christoph
Christophe Christopher Claude Claus Clemens Colin Craig Cristian Curtis Damien Dan Daniel Daniele Darren Dave David Dennis Derek
Detlef Didier Diego Dieter Dietrich Dimitri Dirk Dmitri Domenico Dominik Dominique Donald Douglas Duncan Dylan Eduardo Edward
Edwin Emil Emilio Emmanuel Enrico Enrique Eric Erich Erik Ernest Ernesto Ernst Esteban Ethan Étienne Eugene Fabian Fabio Fabrice
Federico Felipe Felix Ferdinand Fernando Filip Florian Francesco Francis Francisco Franck François Frank Franz Fred Frédéric
Frederick Friedrich Fritz Gabriel Gareth Gary Geoffrey Georg George Georges Gérard Gerald Gerardo Gerhard Gilbert Gilles Giorgio
Giovanni Giuseppe Gonzalo Gordon Greg Gregor Gregory Grzegorz Guido Guillaume Guillermo Günter Gustav Gustavo Hans Harald Harold
Harry Hartmut Hassan Hector Héctor Heinrich Heinz Helmut Hendrik Henri Henrik Henry Herbert Hermann Hiroshi Holger Horst Howard
Hubert Hugo Hugues Ian Ibrahim Ignacio Igor Ingo Isaac Ismael Ivan Iván Jack Jacob Jacques Jaime Jakob Jakub James Jan Janusz
Jared Jason Javier Jeff Jeffrey Jens Jeremy Jérôme Jerry Jerzy Jesse Jesús Jim Jimmy Joachim João Joaquín Joe Joel Johann Johannes
John Jonas Jonathan Jorge Jörg José Josef Joseph Joshua Juan Jules Julian Julien Julio Jürgen Justin Kai Karl Karsten Keith Kenji
Kenneth Kevin Klaus Konrad Krzysztof Kurt Kyle Lars Laurent Lawrence Léon Leo Leon Leonard Leonardo Leszek Liam Lorenzo Louis Luc
Luca Lucas Ludwig Luigi Luis Luís Lukas Lutz Maciej Magnus Manfred Manuel Marc Marcel Marcin Marco Marcos Marcus Marek Mario Mark
Markus Martin Mateo Mateusz Mathias Mathieu Matteo Matthew Matthias Maurice Mauricio Max Maxime Maximilian Mehmet Michael Michał
Michel Miguel Mike Mikhail Milan Mohamed Mohammad Mohammed Moritz Muhammad Mustafa Nathan Nathaniel Neil Nicholas Nicolas Nicolás
Niels Nigel Nikolai Nikolaus Nils Noah Norbert Norman Olaf Oleg Oliver Olivier Omar Oscar Óscar Oskar Otto Owen Pablo Paolo Pascal
Patrice Patrick Patrik Paul Paulo Pavel Pedro Peter Philip Philipp Philippe Phillip Pierre Pieter Piotr Rafael Rainer Rajesh Ralf
Ralph Ramón Raphaël Raúl Raymond Reinhard Rémi René Ricardo Riccardo Richard Rick Robert Roberto Rodrigo Roger Roland Rolf Roman
Ronald Rubén Rudolf Rupert Russell Ryan Salvador Samuel Sanjay Santiago Scott Sean Sebastian Sébastien Serge Sergei Sergey Sergio
Seth Shane Siegfried Simon Stanislav Stanisław Stefan Stefano Stephen Steve Steven Stuart Sven Takashi Ted Terry Theo Theodor
Theodore Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomás Tomasz Tony Travis Tyler Ulrich Umberto Uwe Václav Vicente
Victor Viktor Vincent Vincenzo Vladimir Volker Walter Warren Wayne Werner Wilhelm William Willy Wojciech Wolfgang Xavier Yann
Yannick Yusuf Yves Zachary Zbigniew
"""
_CYRILLIC_WOMEN = """
Александра Алина Алла Анастасия Ангелина Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья Диана Евгения
Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Мария
Надежда Наталия Наталья Нина Оксана Олена Ольга Полина Раиса Светлана София Софья Таисия Тамара Татьяна Ульяна Юлия Яна
"""
_CYRILLIC_MEN = """
Александр Алексей Анатолий Андрей Антон Аркадий Артём Артур Богдан Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
Владислав Всеволод Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин Лев Леонид
Максим Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тарас Тимофей Фёдор Эдуард Юрий Яков
Ярослав
"""
_GREEK_WOMEN = """
Αγγελική Αικατερίνη Αναστασία Άννα Βασιλική Γεωργία Δέσποινα Δήμητρα Ειρήνη Ελένη Ευαγγελία Ιωάννα Κατερίνα Κωνσταντίνα Μαρία Παναγιώτα
Σοφία Χριστίνα
"""
_GREEK_MEN = """
Αθανάσιος Αλέξανδρος Ανδρέας Αντώνιος Βασίλειος Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Δημήτριος Ιωάννης Κωνσταντίνος Κώστας Μιχάλης
Νικόλαος Νίκος Παναγιώτης Σπυρίδων Χρήστος
"""
GIVEN_NAMES = tuple(
    tuple(names.split()) for names in (_WOMEN, _MEN, _CYRILLIC_WOMEN, _CYRILLIC_MEN, _GREEK_WOMEN, _GREEK_MEN)
)
