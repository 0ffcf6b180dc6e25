"""Given names by script and gender, common in English, German, French, Spanish and Russian texts."""

from __future__ import annotations

_WOMEN = """
Anna Maria Laura Sophie Julia Carmen Emma Lucia Claire Elena Sarah Nina
Abigail Ada Adele Adriana Agnes Aisha Alba Alejandra Alexandra Alice Alicia Alina Allison Amanda Amber Amelia Amélie Amy Ana
Andrea Ángela Angela Angelika Anita Anja Anke Ann Anne Annette Annie Antje Antonia Ashley Astrid Audrey Aurélie Ava Barbara
Beate Beatrice Beatriz Begoña Bettina Betty Beverly Birgit Blanca Brenda Brigitte Camille Camila Carla Carmela Carol Carolina
Caroline Carolyn Catalina Catherine Cathérine Cécile Céline Chantal Charlotte Cheryl Chloe Chloé Christa Christiane Christina
Christine Cindy Clara Claudia Concepción Consuelo Corinne Cornelia Cristina Cynthia Dagmar Daniela Danielle Deborah Debra Denise
Diana Diane Dolores Donna Doris Dorothea Dorothy Edith Élise Elisa Elisabeth Élodie Elke Ellen Eleanor Elizabeth Elsa Émilie Emily
Erika Esperanza Esther Eva Evelyn Fatima Fatma Florence Frances Franziska Françoise Frieda Gabriela Gabriele Gabrielle Geneviève
Gertrud Gisela Gloria Greta Guadalupe Gudrun Hannah Hanna Heather Heidi Heike Heidrun Helen Helena Hélène Helga Hildegard Ilse
Inés Ines Inge Ingeborg Ingrid Irene Iris Irma Isabel Isabella Isabelle Jacqueline Jana Jane Janet Janice Jeanne Jennifer Jessica
Jimena Joan Johanna Josefina Joyce Judith Judy Juana Julie Juliette Jutta Karen Karin Karla Katharina Katherine Kathleen Kathrin
Katja Katrin Kelly Kerstin Kimberly Kirsten Kristin Lara Lauren Lea Léa Lena Leonie Leticia Lilly Linda Lisa Lola Lorena Louise
Lourdes Lucie Lucy Luisa Luise Luz Lydia Madeleine Magdalena Manon Manuela Margaret Margarita Margarete Margot Marguerite María
Marianne Maribel Marie Marilyn Marina Marion Marisol Marlene Marta Martha Martina Martine Mary Mathilde Megan Melanie Melissa
Mercedes Mia Michelle Mila Mireille Miriam Mónica Monica Monika Monique Montserrat Nadia Nadine Nancy Natalia Natalie Nathalie
Nicole Nuria Olga Olivia Pamela Paola Patricia Paula Paulina Pauline Petra Pilar Rachel Ramona Raquel Rebecca Regina Renate Rita
Roberta Rocío Rosa Rosario Rosemarie Ruth Sabine Sabrina Samantha Sandra Sara Sharon Shirley Silke Silvia Simone Sofía Sofia Solène
Sonia Sonja Sophia Stefanie Stephanie Stéphanie Susan Susana Susanne Suzanne Sylvia Sylvie Tanja Tatiana Teresa Theresa Thérèse
Ulrike Ursula Ute Valentina Valeria Valérie Vanessa Verónica Veronica Veronika Véronique Victoria Violeta Virginia Virginie Viviane
Waltraud Wendy Ximena Yolanda Yvonne Zoe Zoé
Aiko Akua Amina Ananya Anjali Ayşe Chiara Deepika Emine Emilia Fatoumata Giulia Grace Hana Haruka Ingeborga Jasmine Kavya Keiko
Layla Leila Lakshmi Mariam Mei Nadira Naomi Ngozi Noor Priya Sakura Shreya Soo-jin Sunita Yasmin Yuki Zainab
"""
_MEN = """
Peter John Carlos Thomas David Pierre Michael Jorge Martin Paul James Luis
Aaron Abdul Adam Adolfo Adrian Adrián Ahmed Alain Alan Albert Alberto Alejandro Alex Alexander Alexandre Alexis Alfred Alfredo Ali
Álvaro Andreas Andrés André Andrew Ángel Anthony Antoine Antonio Armando Arnaud Arthur Arturo Axel Benjamin Benjamín Benoît Bernard
Bernd Bernhard Brandon Brian Bruce Bruno Carl Cédric César Charles Christian Christoph Christophe Christopher Claude Claus Clément
Cristian Damien Daniel Dennis Diego Dieter Dietmar Dirk Dominik Dominique Donald Douglas Dylan Eberhard Edgar Eduardo Edward Emil
Emilio Emmanuel Enrique Eric Éric Erich Erik Ernesto Ernst Esteban Étienne Eugene Fabian Fabien Federico Felipe Felix Félix Fernando
Florian Francis Francisco François Frank Franz Fred Frédéric Friedrich Fritz Gabriel Gary Geoffrey Georg George Georges Gerald Gerardo
Gerd Gérard Gerhard Gilbert Gilles Gonzalo Gregor Gregory Grégory Guillaume Guillermo Gustavo Guy Günter Günther Hans Harald Harold
Harry Hartmut Hassan Hector Héctor Heiko Heinrich Heinz Helmut Henri Henrik Henry Herbert Hermann Holger Horst Howard Hugo Ian Ibrahim
Ignacio Ismael Iván Jack Jacob Jacques Jaime Jakob Jan Jason Javier Jean Jeffrey Jens Jeremy Jérôme Jerry Jesse Jesús Joachim Joaquín
Joe Joel Johann Johannes Jonas Jonathan Jordan Jörg José Jose Josef Joseph Joshua Juan Jürgen Jules Julian Julián Julien Julio Justin
Kai Karl Karsten Keith Kenneth Kevin Klaus Konrad Kurt Kyle Larry Lars Laurent Lawrence León Leon Leonard Leonardo Lothar Louis Luc
Lucas Ludwig Lukas Lutz Manfred Manuel Marc Marcel Marco Marcos Mario Mark Markus Mateo Mathieu Matteo Matthew Matthias Matthieu
Maurice Max Maximilian Maxime Miguel Mohamed Mohammed Moritz Nathan Nicholas Nicolas Nicolás Niklas Nils Noah Norbert Olaf Oliver
Olivier Omar Oscar Óscar Otto Pablo Pascal Patrice Patrick Pedro Philip Philipp Philippe Rafael Rainer Ralf Ralph Ramón Raúl Raymond
Reiner Reinhard René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Romain Ronald Rubén Rudolf Russell Ryan Salvador Samuel
Santiago Scott Sean Sébastien Sebastian Sebastián Sergio Siegfried Simon Simón Stefan Stephan Stephen Steven Stéphane Sven Théo Theodor
Thierry Thorsten Tim Timothy Tobias Tomás Torsten Tyler Udo Ulrich Uwe Vicente Victor Víctor Vincent Volker Walter Wayne Werner Wilhelm
William Wolfgang Xavier Yann Yves Zachary
Aarav Amit Arjun Bilal Bill Bob Chidi Dan Dave Ethan Giovanni Giuseppe Greg Haruto Hiroshi Hussein Jim Kenji Khalid Kofi Kwame Liam
Logan Luca Mahmoud Mason Mehmet Mike Mustafa Nikhil Rahul Raj Rajesh Sanjay Satoshi Steve Takeshi Tariq Tom Vikram Yusuf
"""
_RUSSIAN_WOMEN = """
Анна Мария Ольга Елена Ирина Наталья Александра Алина Алла Анастасия Валентина Валерия Вера Вероника Виктория Галина Дарья Евгения
Екатерина Елизавета Зинаида Зоя Инна Кристина Ксения Лариса Лидия Любовь Людмила Маргарита Марина Надежда Нина Оксана Полина Раиса
Светлана София Софья Тамара Татьяна Ульяна Юлия Яна
"""
_RUSSIAN_MEN = """
Иван Пётр Сергей Андрей Павел Дмитрий Александр Алексей Анатолий Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор
Виталий Владимир Владислав Вячеслав Геннадий Георгий Глеб Григорий Даниил Денис Евгений Егор Игорь Илья Кирилл Константин Лев Леонид
Максим Матвей Михаил Никита Николай Олег Петр Роман Руслан Семён Станислав Степан Тимофей Фёдор Эдуард Юрий Яков Ярослав
"""
GIVEN_NAMES = tuple(tuple(dict.fromkeys(names.split())) for names in (_WOMEN, _MEN, _RUSSIAN_WOMEN, _RUSSIAN_MEN))
